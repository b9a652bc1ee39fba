"""Reusable DataFrame transformations shared by the reports, analyses and streams."""
