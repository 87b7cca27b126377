"""Batch jobs and reports on the property, customer and flower tables.

All take ``(spark, data_dir)``. A report answers one question and returns a DataFrame. A job, named
``run_*``, returns a result whose ``tables()`` method provides all of its outputs. The report that
returns a job's main table also writes the other tables when given a ``tables_dir``. The ``sql``
folder holds plain SQL reference queries for the exact reports, which the tests compare against.
"""
