"""Batch analysis of typed motion samples."""
