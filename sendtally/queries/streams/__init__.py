"""Queries that replay an input table through a streaming job."""
