"""Operators that turn a text corpus into training data for language models.

They read ``doc_id`` and ``text`` and ignore all other columns, regardless of name. Null text is
treated as empty, text is never truncated, and empty input produces an empty result.

Scoring, encoding, packing and PII detection process every *row*, including duplicates and rows
with a null id. The other operators process every *document*: rows that share an id count as one
document with the lexicographically greatest text. Rows with a null id are not documents, so they
are omitted from those operators' reports and pass through their filters unchanged.
"""
