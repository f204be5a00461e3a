"""Closed-end fund analytics on Spark, from administrators' extracts to performance reports."""

__version__ = "0.1.0"
