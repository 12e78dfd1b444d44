"""Data sources and sinks: log folders, packed logs, event lists and the store."""
