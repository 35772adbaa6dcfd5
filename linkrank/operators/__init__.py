"""DataFrame-in, DataFrame-out operators over revisions, link graphs and ranks."""
