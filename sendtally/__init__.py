"""Campaign analytics on Spark: catalogue maintenance, delivery facts, web and sales attribution."""

__version__ = "0.1.0"
