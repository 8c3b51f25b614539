"""Table readers and writers for input folders, CSV files, the warehouse and SQL views."""
