"""Reports on audience, engagement, tenants, social sentiment and the catalogue."""
