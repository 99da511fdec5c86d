"""PySpark ingestion, models, data tests and analytics for an e-commerce store."""
