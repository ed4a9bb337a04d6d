"""rivulet: DataFrame operators for message ingestion on Spark.

The library turns topic logs (message envelopes), landed text files, web form
posts and inbound file listings into typed tables, validates and routes
payments to ledgers, enriches streams from static tables, keeps running and
windowed aggregates and writes to topics, checkpointed files and queryable
tables.  Every operator is a function from DataFrame to DataFrame (or Column
to Column) with no actions, so the same code serves batch tables and
Structured Streaming.
"""

__version__ = "0.1.0"
