"""Operators that turn a text corpus and its embeddings into training data for language models.

Documents have ``doc_id`` and ``text`` columns; vectors have a ``vec_id`` column. All operators
handle edge cases consistently:

- Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD. Texts are never
  truncated, so task memory is proportional to the longest text.
- Row-wise operators (``pii``, ``language``, ``bpe``, ``token_counts``, ``toxicity``) return one
  output row per input row, including duplicates and rows with a null id. They preserve all other
  columns, but overwrite any with the same name as an output column. ``divergence`` counts every row.
- Cross-row operators (``minhash``, ``passages``, ``mixing``, ``token_store``, ``similar_vectors``,
  ``search``, ``vector_codes``) use the id as the row key. Rows with a null id are dropped, and the
  rest are deduplicated by id (``tables.deduplicate_by_key``). Extra columns are pruned before joins.
- Empty input produces an empty result with the usual schema.
"""
