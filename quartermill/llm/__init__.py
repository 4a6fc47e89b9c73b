"""Prepare text corpora for language-model training: filter, deduplicate, score and pack.

Every operator takes a DataFrame with an integer `doc_id` and a `text` column. Unless its docstring
says otherwise, it handles edge cases as follows:

- Null text is treated as empty. Texts are never truncated, regardless of length.
- Null or duplicate `doc_id` values are passed through. When documents are sorted, null IDs come
  last, and ties on the ID are broken by the text's hash.
- Duplicate rows each get their own result. Empty input produces empty output.
- Other columns are passed through unchanged, except that an output column replaces an input
  column of the same name.
"""
