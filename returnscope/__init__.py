"""Order-return analytics on Spark: from raw order files to scored requests."""

__version__ = "0.1.0"
