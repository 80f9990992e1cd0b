"""Table sources (Parquet folders, JDBC) and sinks (membership, audit, quarantine)."""

from segmint.sources.tables import (
    FolderSource,
    JdbcSource,
    SnapshotSchemaError,
    check_profile_schema,
    load_catalog,
    read_snapshot,
)

__all__ = [
    "FolderSource",
    "JdbcSource",
    "SnapshotSchemaError",
    "check_profile_schema",
    "load_catalog",
    "read_snapshot",
]
