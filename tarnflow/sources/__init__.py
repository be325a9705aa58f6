"""Data sources: topics, their schemas, delimited files and generated records."""
