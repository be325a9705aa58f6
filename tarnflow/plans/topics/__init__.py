"""Pipelines that copy, populate and validate topics."""
