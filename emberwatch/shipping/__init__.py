"""End-to-end batch jobs that deliver telemetry to a search index or a document store."""
