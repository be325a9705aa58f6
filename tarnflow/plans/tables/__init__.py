"""Pipelines that write to stored tables and inspect them."""
