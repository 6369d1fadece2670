"""Statistical models of the vote and of geocoding quality."""
