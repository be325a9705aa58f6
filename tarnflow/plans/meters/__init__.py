"""Pipelines for meter files, the meter topic and the readings archive."""
