"""Operators that prepare text and vectors for training language models.

Nothing outside this package imports it, so it can be left out of a deployment.
"""
