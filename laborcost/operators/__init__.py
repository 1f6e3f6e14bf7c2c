"""Reusable DataFrame transformations shared by jobs and reports. This package does not write tables."""
