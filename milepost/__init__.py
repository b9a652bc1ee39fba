"""Milepost: highway traffic analytics on PySpark, in batch and streaming."""

__version__ = "0.1.0"
