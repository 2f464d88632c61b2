"""Queries on web sessions, visitors and tracking keys."""
