"""Pipelines for metering device status reports, whose schema evolves across versions."""
