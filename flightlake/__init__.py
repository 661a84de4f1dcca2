"""flightlake: aircraft position analytics on Spark.

The package turns aircraft position data (feed snapshots, topic messages and
landed observation tables) into typed tables, daily metrics, summaries,
quality verdicts and streams, using only the DataFrame, SQL and Structured
Streaming APIs.  Every operator is a ``DataFrame -> DataFrame`` function that
works the same on batch and streaming input where the semantics allow.
"""

__version__ = "0.1.0"
