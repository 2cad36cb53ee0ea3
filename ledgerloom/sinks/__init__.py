"""Data sinks: files, keyed messages and webhooks."""
