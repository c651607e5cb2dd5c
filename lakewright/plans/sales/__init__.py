"""Sales orders: CSV ingestion and export, data quality checks, and reports."""
