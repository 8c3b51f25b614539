"""The four yearly insight reports."""
