"""Pipelines for the forum feed and the posts and comments topics."""
