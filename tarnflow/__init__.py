"""Turn message topics into queryable tables with Spark DataFrames and Structured Streaming."""

__version__ = "0.2.0"
