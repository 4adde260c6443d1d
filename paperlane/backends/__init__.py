"""Backends answer the three questions of the pipeline: which type is this
document, what are its fields, and are the answers valid.

``RuleBackend`` (the default) answers with native Spark expressions over the
document text.  ``CallableBackend`` wraps functions you supply -- typically a
model client -- in Arrow-batched ``mapInPandas`` calls.
"""
from paperlane.backends.callable import CallableBackend

__all__ = ["CallableBackend"]
