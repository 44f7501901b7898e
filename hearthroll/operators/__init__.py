"""Reusable DataFrame transformations. They assume skewed data, where any key may hold a third of all rows."""
