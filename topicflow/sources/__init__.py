"""Readers for the archive tables, raw feed lines and text files."""

from topicflow.sources.tables import read_table

__all__ = ["read_table"]
