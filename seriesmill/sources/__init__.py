"""I/O layer: table schemas, landed inputs, CSV files, scratch space and the store."""
