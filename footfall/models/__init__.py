"""Models trained on the event history: propensity scores, recommendations, segmentation and forecasts."""
