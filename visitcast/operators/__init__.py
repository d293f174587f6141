"""Transforms: pure ``DataFrame -> DataFrame`` functions with no I/O."""
