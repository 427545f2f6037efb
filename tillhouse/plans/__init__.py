"""Batch jobs, grouped by subject area.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also accept a ``root``
directory, which defaults to scratch space. If a job can be expressed in SQL, the adjacent ``sql``
directory contains the equivalent query, named after the job.
"""
