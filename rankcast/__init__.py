"""rankcast: league-standings analytics on Spark.

Reads final tables, landed REST feed documents, topic records and chat-bot
requests; unnests them into one row per club and season; fits and evaluates a
linear model of final rank; and scores real seasons and what-if scenarios with
the same DataFrame functions in batch and in Structured Streaming.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
