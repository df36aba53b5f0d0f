"""Ready-to-run queries. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Queries run the plans and jobs with the values in :mod:`skylag.queries.settings`. Any tables or models are written to
a new store under the session's shared directory; call the jobs directly to use your own store.
"""
