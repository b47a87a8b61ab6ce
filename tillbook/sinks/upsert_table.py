"""A merge-on-read upsert table that keeps the latest version of each row."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from tillbook.scaling.joins import salted_join
from tillbook.scaling.key_ranges import filter_by_keys
from tillbook.sinks.batch_table import BatchTable


class UpsertTable:
    """A table of the latest row per integer key, ordered by the version columns (nulls lowest).

    Each batch appends its changed rows. These are merged with older rows on read, and recent
    batches are compacted periodically. Deletes are stored as tombstone rows, so a late-arriving
    older change cannot restore a deleted key.
    """

    def __init__(self, batches: BatchTable, key: str, version_cols: Sequence[str]):
        self.batches = batches
        self.key = key
        self.version = list(version_cols)

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        snapshot, appended = self.batches.read_parts()
        return snapshot.join(appended, self.key, "left_anti").unionByName(
            self._newest(appended)
        )

    def is_started(self) -> bool:
        """Return whether any batch has been committed."""
        return self.batches.has(0)

    def start_from(self, df: DataFrame) -> None:
        """Write the initial snapshot as batch 0. ``df`` must have one row per key."""
        self.batches.replace(0, df.sortWithinPartitions(self.key))

    def merge(
        self, batch_id: int, df: DataFrame, carry: Mapping[str, str] | None = None
    ) -> None:
        """Upsert the latest row per key from ``df``, unless the stored version is equal or newer.

        ``carry`` maps target columns in the new row to source columns in the row it replaces.
        """
        if self.batches.has(batch_id):
            return
        carry_cols = [
            col(source).alias(target) for target, source in (carry or {}).items()
        ]
        keys = df.select(self.key).distinct()
        existing = self._newest(filter_by_keys(self.batches.read(), keys, self.key))
        joined = self._newest(df).join(
            self._versions(existing, *carry_cols), self.key, "left"
        )
        self.put(batch_id, self._completed(self._news(joined)))

    def put(self, batch_id: int, df: DataFrame) -> None:
        """Upsert without checking versions. ``df`` must contain only the latest row per key."""
        self.batches.append(batch_id, df.sortWithinPartitions(self.key))
        self.batches.compact_if_due(self.key, self._folded)

    def unapplied(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that have a new key or a newer version than the stored row."""
        return self._news(
            salted_join(df, self._versions(self.read()), [self.key], "left")
        )

    def _completed(self, updates: DataFrame) -> DataFrame:
        """Prepare merged rows for writing. Subclasses may override this hook."""
        return updates

    def _folded(self, versions: DataFrame) -> DataFrame:
        """Return the rows to retain when compacting consecutive batches."""
        return self._newest(versions)

    def _newest(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Return the latest row per key, with ``aggregates`` overriding the named columns."""
        value_cols = ", ".join(
            name for name in df.columns if name not in (self.key, *aggregates)
        )
        latest = expr(
            f"max_by(struct({value_cols}), struct({', '.join(self.version)})) AS newest"
        )
        aggs = (aggregate.alias(name) for name, aggregate in aggregates.items())
        return (
            df.groupBy(self.key)
            .agg(latest, *aggs)
            .select(self.key, "newest.*", *aggregates)
        )

    def _versions(self, df: DataFrame, *carry_cols: Column) -> DataFrame:
        return df.select(
            self.key, struct(*self.version).alias("stored_version"), *carry_cols
        )

    def _news(self, joined: DataFrame) -> DataFrame:
        stored = col("stored_version")
        return joined.where(stored.isNull() | (struct(*self.version) > stored)).drop(
            stored
        )
