"""The always-on jobs: raw tables, per-minute statistics, the archive, and their deployment."""
