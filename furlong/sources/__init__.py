"""Data sources and sinks: the table store, scratch space, landing folders and SQLite files."""
