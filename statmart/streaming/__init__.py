"""Structured Streaming jobs: landed-file arrival and weekly loads."""
