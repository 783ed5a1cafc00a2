"""Data quality checks, quarantine, freshness and completeness for raw tables and models."""
