"""Readers and cleaners for the device feed, the rooms' CSV exports and stored tables."""
