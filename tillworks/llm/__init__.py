"""Text corpus preparation for LLM training: filtering, deduplication, formatting and packing.

Document operators take a DataFrame with ``doc_id`` and ``text`` columns. All of them process the
full text, treat null text as empty, and return no rows for empty input. Nothing else in tillworks
depends on this package.
"""
