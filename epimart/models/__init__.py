"""Statistical models of the reports: trends, forecasts, peer groups, estimates and adjustments.

All fitting runs as Spark aggregations. Only model parameters are collected to the driver between
iterations, and their number is independent of the data size.
"""
