"""Jobs that turn a raw text corpus into training data.

Quality filters, deduplication, language-model scoring, tokenization, packing
and token storage.  Every operator takes and returns DataFrames; ``jobs`` holds
one function of (spark, root) per named query.
"""
