"""Text preprocessing for language model training: filtering, deduplication, scoring and packing.

Unless documented otherwise, operators take a DataFrame with ``doc_id`` and ``text`` columns. They
process the full text, treat null text as empty, and return an empty result for empty input.

Nothing else in the library depends on this package.
"""
