"""DataFrame-in, DataFrame-out operators of the prepare, validate and model jobs."""
