"""Marketplace analytics on Spark: raw loads, cleaning, marts, reports and checks."""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
