"""Prebuilt queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Inputs are never modified. Queries that write output do so under a work directory, by default a new
one in ``spark.checkpoint.dir``. Passing the same work directory again resumes from its existing state.
"""
