"""Text preprocessing for language model training: cleaning, deduplication, search, tokenization and packing.

Nothing else in the library depends on this package. Its operators follow these conventions:

- Null text is treated as an empty string, and an empty input produces an empty result with the usual schema.
- Every row is a separate document, even if its id is null or the entire row is a duplicate.
- Row-level operators, which need only the row's own text, take a column and return a column.
- Corpus-level operators that preserve the input rows add one struct column, named by ``out``.
  It replaces any input column of the same name; all other columns pass through, regardless of name.

:mod:`ledgerloom.llm.jobs` applies each operator to the tables of a corpus.
"""
