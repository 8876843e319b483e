"""Column expressions for AQI, weather and calendar features, UTC timestamps and JSON parsing."""
