"""linkrank: link analysis over wiki revision dumps, written as Spark DataFrame jobs.

The package reads blank-line-separated revision dumps (or their table form),
rebuilds the article link graph as it stood before any day, ranks pages with
an iterative damped link-rank recurrence and reports on the graph and the
ingest. Every operator is a plain function from DataFrames to a DataFrame;
the pipelines in :mod:`linkrank.plans` chain them and write their outputs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
