"""Named read-only queries. Each takes a Spark session and a ``source`` directory of ``<table>.parquet`` datasets.

When given the ``output`` directory of earlier jobs, a query reads the tables those jobs wrote.
"""
