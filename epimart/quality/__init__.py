"""Data quality checks. They return findings as rows and never fail a run or modify data."""
