"""Writers for the JSON, GeoJSON and CSV files that the map fetches."""
