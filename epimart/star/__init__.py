"""The star schema: three dimensions, the fact table, and the cell aggregates used by all analyses."""
