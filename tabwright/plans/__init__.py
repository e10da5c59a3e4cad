"""Spark jobs, grouped by domain.

Entry points named like ``signal_...``, ``equip_...``, ``house_...`` or ``run_...`` take a SparkSession and
the input data directory, and return a DataFrame. Jobs that write tables use their ``output``
directory, which defaults to a new directory under ``spark.checkpoint.dir``. The underlying
transformations take DataFrames, so they work with any data source.
"""
