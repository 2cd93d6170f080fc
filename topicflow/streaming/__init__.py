"""Streaming and incremental jobs: archive rows and feed files processed as they land."""
