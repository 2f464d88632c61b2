"""Batch jobs that apply operators, write tables, quarantine invalid input and log row counts."""
