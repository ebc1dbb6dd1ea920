"""Text corpus preparation for language model training: filtering, deduplication, scoring, tokenization and layout.

Each operator is a function over DataFrames. Documents have `doc_id` and `text` columns; other columns are ignored
unless an operator specifies them. `jobs` applies the operators to a directory of tables. Nothing else in the library
depends on this package.
"""
