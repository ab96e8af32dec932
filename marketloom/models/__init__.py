"""Fitted models: attribution, response curves, customer scores and forecasts."""
