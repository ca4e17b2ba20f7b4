"""Incremental and streaming jobs that keep the readings and summary tables current."""
