"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame with an integer `doc_id` and a string `text`. All handle edge cases the same
way:

- Null text is treated as an empty string.
- A null `doc_id` is a valid ID and sorts last.
- Rows with the same `doc_id` and `text` count as one document and all receive its result.
  Different texts with the same ID are separate documents, ordered by a hash of the text.
- Other columns are never read, so their names cannot collide. Filters pass them through unchanged.
- An empty DataFrame produces an empty result with the usual schema.
"""
