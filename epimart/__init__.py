"""A Spark data warehouse for yearly, regional tuberculosis counts.

Raw reports are loaded into a star schema, aggregated into marts, checked for quality and turned
into reports, dashboard tables and forecasts. See the README for an overview of the packages.
"""
