"""The queries and whole jobs, each a function of ``(spark, root)`` or of input DataFrames and paths."""
