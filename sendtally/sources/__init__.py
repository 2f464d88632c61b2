"""Readers for input tables and raw API responses, and storage for the tables that jobs write."""
