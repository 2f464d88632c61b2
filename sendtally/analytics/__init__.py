"""Read-only analytics over the catalogue, facts, sessions and raw API responses.

Unless a function documents otherwise, identical fact rows and repeated sessions are deduplicated.
"""
