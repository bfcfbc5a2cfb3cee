"""Table schemas, readers and writers, and streaming sources."""
