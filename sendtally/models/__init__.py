"""Models fitted on Spark. Only coefficients and per-date totals are collected to the driver."""
