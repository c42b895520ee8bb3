"""Spark pipelines for listed companies' financial statements, from raw filings to fundamental indicators.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``models`` machine learning models,
``sources`` all readers and writers, ``jobs`` and ``streaming`` the batch and streaming jobs that maintain tables, and
``plans`` the named queries over a directory of tables.
"""
