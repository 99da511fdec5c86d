"""Data tests, reconciliations, ingestion audits and CSV profiling."""
