"""Queries on the campaign list, the stored catalogue and its edits."""
