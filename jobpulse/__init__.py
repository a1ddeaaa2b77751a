"""jobpulse: Spark jobs that analyse job postings in social-media feeds.

The package turns raw posts (stored tables or a live message topic) into map points, per-state
rankings of job categories, a category vocabulary that grows from hashtag co-occurrence, a
short-term posting-volume trend score and author activity counts.  Every operator is a function
from DataFrames to DataFrames built from Spark's own relational and column operators, so the same
code serves batch tables and Structured Streaming micro-batches.
"""

__all__ = ["session"]
