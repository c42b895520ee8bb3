"""Data sources and sinks: table definitions, the Parquet warehouse, data exchange files and the relational database."""
