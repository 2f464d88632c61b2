"""Column expressions built from native Spark functions. Invalid input yields null, never an error.

None of them depend on the session time zone or ANSI mode.
"""
