"""Streaming utilities: job control, replay of recorded tables, and window update strategies."""
