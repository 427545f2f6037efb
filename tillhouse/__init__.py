"""Tillhouse: a retail data warehouse built on PySpark and plain Parquet.

The package provides column expressions (``functions``), generic DataFrame transformations (``operators``),
table definitions and storage (``sources``), and the star schema with its loaders (``warehouse``). ``plans``
and ``streaming`` combine these into batch and streaming jobs. Every job takes ``(spark, data_dir)`` and
returns a DataFrame. Run ``python -m tillhouse list`` to list all jobs.
"""

__version__ = "0.2.0"
