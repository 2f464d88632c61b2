"""Queries on the raw API responses."""
