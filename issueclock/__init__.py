"""Collect closed issues, analyse resolution times and predict them for new issues with Spark."""

__version__ = "0.1.0"
