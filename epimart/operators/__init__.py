"""Domain-agnostic DataFrame operators. Column names must be plain, unquoted identifiers."""
