"""Deployable jobs. Each takes its topics and tables as arguments and writes to a data lake."""
