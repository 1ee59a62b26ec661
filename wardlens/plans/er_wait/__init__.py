"""Prediction of total ER wait time from features available at patient arrival."""
