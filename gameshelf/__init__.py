"""Harvest, clean, store and export a paginated video game catalog with Spark.

``functions`` provides column expressions, ``operators`` DataFrame transformations and ``sources``
file and service I/O. ``plans`` and ``streaming`` compose them into jobs.
"""

__version__ = "0.3.0"
