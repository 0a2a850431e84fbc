"""Streaming upkeep of the daily rollup and the KPIs."""
