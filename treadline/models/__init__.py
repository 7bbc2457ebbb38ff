"""Spark ML classifiers for archetype, road surface and driving style."""
