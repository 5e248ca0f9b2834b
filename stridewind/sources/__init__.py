"""Data sources: recorded tables, folders of text files, and message topics."""
