"""Data I/O: declared schemas, lake paths, tables, the catalog and the run log."""
