"""Incremental processing of the click log as it arrives."""
