"""paperlane: document intake, extraction and review on Spark.

Document types and their questions live in ordinary tables.  Files are
classified, their type's fields are extracted, answers are validated, and
reviewers' corrections and approvals are applied -- all as DataFrame and
Structured Streaming jobs, so the same code runs on a laptop or a cluster.
"""

__all__ = ["jobs"]
