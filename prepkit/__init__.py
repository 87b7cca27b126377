"""Prepare, explore and cluster large tables with PySpark.

``functions`` provides column expressions, ``operators`` provides generic DataFrame operations, and
``sources`` reads and writes tables. ``plans`` and ``streaming`` combine them into the batch and
streaming jobs for the property, customer and flower tables.
"""

__version__ = "0.1.0"
