"""DataFrame-in, DataFrame-out operators of the intake engine."""
