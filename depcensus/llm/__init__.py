"""Text corpus preparation for language model training.

Operators take DataFrames and read only the columns they name, mostly `doc_id` and `text`. Null
text is treated as empty, and empty input produces an empty result. Words are delimited by ASCII
whitespace. Nothing else in the library depends on this package.
"""
