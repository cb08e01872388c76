"""Declared schemas, table readers and writers."""

from lendwise.sources.schemas import SCHEMAS, schema_of
from lendwise.sources.tables import LendingTables, import_csv_tables, load_table, preview_rows, read_csv_table
from lendwise.sources.sinks import publish_view, write_snapshot, write_stamped

__all__ = [
    "SCHEMAS", "schema_of", "LendingTables", "import_csv_tables", "load_table", "read_csv_table",
    "preview_rows", "publish_view", "write_snapshot", "write_stamped",
]
