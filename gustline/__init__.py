"""Spark-native weather-risk analytics.

Turns daily weather forecasts for any number of locations into risk reports:
landed fetches (bronze) are parsed and cleaned into one row per city and day
(silver), gated on data-quality rules, scored (gold), merged into a small
dimensional warehouse and reported on.  Every step is a DataFrame transformation
that Spark plans, partitions and distributes.
"""

__all__ = ["config", "schemas", "session"]
