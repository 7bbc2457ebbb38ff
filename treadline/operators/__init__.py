"""Reusable DataFrame transformations that handle data skew, where one vehicle accounts for much of the data."""
