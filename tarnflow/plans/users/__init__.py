"""Pipelines for the user update (``table1``) and user event (``table2``) topics."""
