"""Declared schemas, raw-table readers and stored-table writers."""

from shopwise.sources.schemas import DECLARED, declared_schema
from shopwise.sources.tables import (
    SchemaMismatch, append_rows, backfill_columns, conform, load_typed_tables, preview, read_table, read_tables,
    replace_table, table_path,
)

__all__ = [
    "DECLARED", "SchemaMismatch", "append_rows", "backfill_columns", "conform", "declared_schema", "load_typed_tables",
    "preview", "read_table", "read_tables", "replace_table", "table_path",
]
