"""Text corpus preparation for language-model training: filter, deduplicate, tokenize and shard.

The operators take a DataFrame with an integer `doc_id` and a string `text`. Unless documented
otherwise, they handle edge cases as follows:

- Every input row is a document and produces one output row, even if its id is null or duplicated.
- Null text is treated as an empty string, and text is never truncated.
- An empty input produces an empty result with the usual schema.
- Other columns pass through unchanged, unless an output column of the same name overwrites them.
"""
