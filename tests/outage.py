"""Fault injection for interrupting a job between two writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from tillbook.sinks.batch_table import BatchTable


class Outage(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def outage_at(table_name: str, failing_batch: int) -> Iterator[None]:
    """Raise Outage before `failing_batch` is written to the table in directory `table_name`."""
    original_write = BatchTable._write

    def write_or_fail(table: BatchTable, batch_id: int, *args) -> None:
        if table.path.endswith(f"/{table_name}") and batch_id == failing_batch:
            raise Outage
        original_write(table, batch_id, *args)

    with patch.object(BatchTable, "_write", write_or_fail):
        yield
