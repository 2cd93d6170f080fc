"""topicflow: trending-topic analytics over social-post feeds, built on Spark DataFrames.

Every public operator is a lazy ``DataFrame -> DataFrame`` transformation built from
Spark's own functions, so the same code runs on a laptop session or a cluster. Jobs that
read whole tables live in :mod:`topicflow.plans`; streaming jobs in :mod:`topicflow.streaming`.
"""

__version__ = "0.1.0"
