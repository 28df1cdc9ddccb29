"""tripline: taxi trip analytics on Spark.

Land monthly trip files into a bronze table, clean and enrich the trips,
build revenue, tipping and route-efficiency marts, check the data against
declared rules, and keep the marts current in batch, incremental or
streaming runs - all as DataFrame operations that run unchanged on a laptop
or a cluster.
"""

__version__ = "0.1.0"
