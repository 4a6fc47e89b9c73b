"""Time series models: trends, seasonality, structural breaks, similarity and forecasting.

Spark resolves revisions, groups observations and aggregates across series. NumPy does the linear
algebra inside tasks, on one bounded chunk of series at a time.
"""
