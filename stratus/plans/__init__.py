"""Ready-made queries. Each takes ``(spark, source_dir)`` and returns a lazy DataFrame."""
