"""Text corpus preprocessing for language model training: filtering, deduplication, tokenisation.

Documents are DataFrames with an integer ``doc_id`` and a string ``text`` column. Unless an operator
states otherwise, null text is treated as empty, invalid UTF-8 is replaced with U+FFFD, ids may be
null or duplicated, extra columns may have any name, and empty input produces empty output.
"""
