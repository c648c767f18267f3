"""Text corpus preprocessing for language model training: filtering, deduplication, scoring, tokenization and sharding.

Operators take a DataFrame with an integer `doc_id` column and a `text` column. Unless documented
otherwise, they all handle edge cases the same way:

- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Reports have one row per input row, including duplicates. Rows with the same ID and text count as
  one document. A null ID is valid and sorts last.
- Extra columns are never read, so their names cannot collide with intermediate columns. Operators that
  return documents pass them through, except that an output column overwrites an input column of the same name.
"""
