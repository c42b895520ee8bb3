"""Batch jobs that write tables.

Each job takes a session, a ``source`` directory of ``<table>.parquet`` and an ``output`` directory, and returns its
result read back from storage. Existing tables in ``output`` take precedence over those in ``source``, so successive
runs build on each other. Any job can be safely interrupted and rerun. ``output`` defaults to a scratch location.
"""
