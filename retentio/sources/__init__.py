"""Sources and sinks: declared table schemas, CSV reading, ingest jobs, snapshots."""
