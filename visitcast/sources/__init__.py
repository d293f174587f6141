"""Readers and writers: raw input tables, the warehouse, the CSV archive,
the lookup seeds and the two API payload feeds."""
