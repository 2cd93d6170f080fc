"""Jobs over whole tables: each function takes a session and the folder holding the tables.

A job reads only the columns it needs, composes operators from :mod:`topicflow.operators`
and returns a lazy DataFrame; the caller decides when to act on it.
"""
