"""Text corpus preparation for language model training. Nothing else in the library depends on this package.

Filtering is in ``language``, ``toxicity`` and ``quality``; similarity search in ``simhash`` and ``vector_search``;
sampling and data layout in ``mixing`` and ``sharding``; tokenization and file formats in ``sentence_pieces``,
``token_records`` and ``warc``. ``queries`` applies each of them to a directory of tables.

Operators that add columns overwrite existing columns of the same name and preserve all others.
"""
