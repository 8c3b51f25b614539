"""Shared Spark runtime utilities: sessions, concurrency, small-file I/O and scratch storage."""
