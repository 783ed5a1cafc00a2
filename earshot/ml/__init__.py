"""Features and models: listener segments, episode forecasts and podcast recommendations."""
