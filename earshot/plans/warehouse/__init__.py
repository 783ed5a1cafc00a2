"""Silver and gold models: staging views, dimensions, the listening fact table and their history."""
