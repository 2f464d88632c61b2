"""Queries that build, repair and audit the fact tables."""
