"""Training data preparation for language models: filtering, deduplication, mixing and encoding.

Document operators read the ``doc_id`` and ``text`` columns and treat null text as empty. Other
columns are ignored or passed through unchanged, regardless of their names. Nothing else in
the library depends on this package.
"""
