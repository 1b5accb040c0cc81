"""Warehouse builds, the daily load and the reports over the star schema."""
