"""Models trained on viewing history: recommendations, segments, predictions and forecasts."""
