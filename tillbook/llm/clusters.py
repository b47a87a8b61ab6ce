"""Assign each row a cluster and a link count from the links between distinct contents.

Rows with identical content share a ``fingerprint`` and are searched once. Instead of emitting every
matching pair, a task emits a spanning forest and a link count per fingerprint, so its output is no
larger than its input.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tillbook.llm.tasks import Columns
from tillbook.runtime import materialize
from tillbook.scaling.components import connected_components
from tillbook.scaling.joins import look_up

FINDINGS_SCHEMA = "fingerprint binary, root binary, links long"


class LinkAccumulator:
    """Track link counts and union-find roots for a table of ``fingerprint`` and ``copies``."""

    def __init__(self, contents: pa.Table):
        self._fingerprints = contents["fingerprint"].combine_chunks()
        self._copies = contents["copies"].to_numpy()
        self._links = np.zeros(len(contents), np.int64)
        self._root = np.arange(len(contents))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between row indices. Each pair may be added only once across all tasks."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        while (roots_differ := self._root[left] != self._root[right]).any():
            left = self._root[left[roots_differ]]
            right = self._root[right[roots_differ]]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._root[self._root]) != self._root).any():
                self._root = grandparents

    def findings(self) -> Columns:
        """Return the ``FINDINGS_SCHEMA`` columns for rows with at least one link."""
        linked = np.flatnonzero(self._links)
        take = self._fingerprints.take
        return take(linked), take(self._root[linked]), self._links[linked]


def label_clusters(
    members: DataFrame, contents: DataFrame, forest_edges: DataFrame, id_column: str
) -> DataFrame:
    """Replace each member's ``fingerprint`` with ``n_links`` and ``component_id``.

    ``contents`` holds ``copies`` and ``first_id`` for every fingerprint. Exact duplicates are
    linked to each other. A member with a null fingerprint has no links.
    """
    forest_edges = materialize(forest_edges, "findings")
    components = connected_components(forest_edges, "fingerprint", "root")
    link_counts = forest_edges.groupBy("fingerprint").agg(F.sum("links").alias("links"))
    linked = link_counts.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    clustered = materialize(
        contents.join(linked, "fingerprint", "left")
        .where("copies > 1 OR links > 0")
        .selectExpr(
            "fingerprint",
            "first_id",
            "coalesce(component, fingerprint) AS component",
            "coalesce(links, 0) + copies - 1 AS n_links",
        ),
        "clustered",
    )
    n_clustered = clustered.count()
    component_ids = clustered.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    cluster_labels = look_up(
        clustered, component_ids, ["component"], size=n_clustered
    ).drop("component", "first_id")
    labeled = look_up(
        members, cluster_labels, ["fingerprint"], "left", size=n_clustered
    )
    return labeled.select(
        *(name for name in members.columns if name != "fingerprint"),
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("component_id", id_column).alias("component_id"),
    )
