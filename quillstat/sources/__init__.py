"""Table readers, line-table loaders and report sinks."""
