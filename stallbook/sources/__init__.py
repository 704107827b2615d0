"""Table sources and sinks: the export, the job result store, and scratch storage."""
