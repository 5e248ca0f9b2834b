"""Batch analysis of weather by station and observation date."""
