"""``pyspark.ml`` stages for preprocessing, models and decision rules, plus end-to-end model pipelines.

The stages can be chained with Spark's built-in stages. They accept ``Vector`` or ``array<double>`` vectors, preserve
every row, and propagate nulls. Fitted state uses the same Parquet tables as a model checkpoint; nothing is pickled.
"""
