"""Operators that prepare text corpora for training language models.

All operators handle edge cases consistently, through `corpus.deduplicate_by_id`:

- Rows are deduplicated by id, and rows with a null id are dropped.
- Null text is treated as an empty string. Text is never truncated.
- Columns that an operator does not use are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""
