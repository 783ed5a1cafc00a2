"""Operational reports: rate limits, quotas, security, service levels and query cost."""
