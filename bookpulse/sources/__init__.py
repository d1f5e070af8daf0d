"""Table schemas, readers for stored tables and raw review files, and sinks."""
