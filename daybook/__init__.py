"""daybook: history and reporting for sources that only report their current state.

A game that publishes only its live state (player prices, ownership, fixtures, managers' teams)
is saved once a day. daybook turns those daily snapshots into partitioned tables, merges the
history as schemas drift, derives per-player trends with window functions and publishes
reporting views. Every step is a Spark DataFrame or Spark SQL plan, so the same code serves one
day of data on a laptop or years of it on a cluster.
"""

__version__ = "0.1.0"
