"""Duration forecasts trained on historical documents."""
