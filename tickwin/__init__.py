"""Windowed analytics over market price ticks, as Spark batch and streaming jobs."""

__version__ = "0.1.0"
