"""Forecasting, segmentation and risk models, trained and scored on Spark."""
