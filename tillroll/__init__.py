"""Retail sales analytics on Spark: cleaning, rollups, KPIs, reports and refresh jobs."""

__version__ = "0.1.0"
