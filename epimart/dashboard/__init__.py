"""Dashboard tables, with one module per tab.

Functions take `cells` (see `epimart.star.cells`) or `yearly` (see `epimart.marts.regional`), so
their input can be filtered with `filters.filter_cells`. Those that use neither sex nor age group
also accept regional totals. Percentages are never capped, and only the regional mart's are rounded.
"""
