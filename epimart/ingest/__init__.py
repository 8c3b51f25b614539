"""Raw layer ingestion from full tables or from the lines of delivered CSV files."""
