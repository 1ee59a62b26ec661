"""Exploratory analysis: data profiling, distributions, hypothesis tests, trends and forecasts."""
