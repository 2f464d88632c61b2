"""Queries on campaign details."""
