"""Data sources and sinks: raw tables, file directories, the warehouse and scratch storage."""
