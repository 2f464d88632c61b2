"""Queries on campaign, channel and variation performance."""
