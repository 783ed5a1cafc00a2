"""Bronze layer ingestion and maintenance for feeds, mentions and events."""
