"""Input tables: declared schemas, readers and file-tree scans."""

from pagewright.sources.tables import (
    SCHEMAS,
    kv_batches,
    kv_probes,
    logins,
    read_table,
    repo_files,
    requests,
    site_files,
    table_path,
)

__all__ = [
    "SCHEMAS", "kv_batches", "kv_probes", "logins", "read_table", "repo_files",
    "requests", "site_files", "table_path",
]
