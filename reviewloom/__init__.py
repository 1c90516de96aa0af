"""Turn shop reviews and product listings into question/answer training data with Spark."""

__version__ = "0.2.0"
