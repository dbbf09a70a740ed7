"""Reusable DataFrame transformations that take column names as arguments and compose with `DataFrame.transform`."""
