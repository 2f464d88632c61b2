"""Queries that fit a model and show its results."""
