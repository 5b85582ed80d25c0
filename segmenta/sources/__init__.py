"""Table sources and sinks: feed tables, delimited files, writers and the snapshot store."""
