"""Match-history analytics for five-a-side team games, on Spark DataFrames.

The package turns landed match JSON into typed tables, keeps those tables
current with repeatable batch and streaming loads, and answers questions from
a player's point of view for one, many or all players in one job.

Layout:

- ``schemas``: the stored tables and the landed payloads as ``StructType``.
- ``sources``: readers of stored tables and of landed responses.
- ``functions``: reusable column expressions (win flag, labels, clocks).
- ``operators``: DataFrame-to-DataFrame operators (selection, statistics,
  loads and merges, reports, insights, models).
- ``plans``: runnable queries and load jobs that read a folder of tables.
- ``streaming``: checkpointed Structured Streaming loads.
"""

__all__ = ["schemas", "session"]
