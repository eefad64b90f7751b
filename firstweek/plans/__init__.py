"""Whole jobs: history and daily features, replays, and the partitioned feature table."""
