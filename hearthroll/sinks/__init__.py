"""Output sinks: files, atomically committed tables and catalog entries."""
