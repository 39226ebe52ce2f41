"""Models trained on customer and activity data."""
