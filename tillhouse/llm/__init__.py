"""Text corpus preparation for LLM training: filtering, deduplication, mixing, encoding and search.

Operators take DataFrames with an integer ``doc_id`` column and a ``text`` column, and ignore columns they do not
reference. Words are delimited by ASCII whitespace. ``queries`` applies each operator to the
tables in a data directory. No other package depends on this one.
"""
