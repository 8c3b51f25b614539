"""Common ad hoc analyst queries that run directly on a folder of raw tables.

Unlike the marts, these count every report once and need no matching dimension row, unless noted.
"""
