"""Queries on the attribution report and its alternatives."""
