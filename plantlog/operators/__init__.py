"""DataFrame transformations used by the ingest, extract and audit jobs."""
