"""Source tables: declared schemas, reads, SQL over views, ingestion and CSV export."""
