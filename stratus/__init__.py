"""stratus: catalogue, text, metric, request-log and digit-image analytics on Spark.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark's
own DataFrame API, so Catalyst plans, prunes and pushes down the whole query.
``stratus.plans`` holds ready-made queries that take ``(spark, source_dir)``;
``stratus.streaming`` holds their Structured Streaming counterparts.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
