"""Jobs with side effects: the store, ingest, reports and repairs."""
