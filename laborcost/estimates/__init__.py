"""Sketches, fitted models and forecasts for hours and cost."""
