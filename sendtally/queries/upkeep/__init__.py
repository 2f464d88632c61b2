"""Maintenance queries that update multiple warehouse tables together."""
