"""Ingest raw motion logs and weather exports as typed rows and messages."""
