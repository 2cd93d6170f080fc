"""Intermediate tables in the folder that all executors share."""

from topicflow.workspace import saved

__all__ = ["saved"]
