"""DataFrame-in, DataFrame-out operators over flows, samples, scores and series."""
