"""shoplake: an online shop's raw tables turned into cleaned models, marts and checks on Spark.

Layers:

- ``sources``    typed reads of the landed tables, loaders and the order upsert
- ``functions``  column expressions shared by the models (title case, ratios, durations)
- ``operators``  DataFrame -> DataFrame models: staging, enrichment, marts, checks, history, reports
- ``plans``      jobs of ``(spark, location)`` that read a folder of tables and return a result
- ``streaming``  Structured Streaming jobs over the clickstream
"""

__version__ = "0.1.0"
