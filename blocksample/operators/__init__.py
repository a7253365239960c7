"""DataFrame-in, DataFrame-out operators of the block model."""
