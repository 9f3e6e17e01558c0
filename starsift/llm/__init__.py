"""Training corpus preparation: extract, filter, deduplicate, decontaminate, tokenize and pack.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Nothing
outside this subpackage depends on it.

Every operator processes a very long text unsplit, in its own batch, and returns an empty result
with the usual schema for empty input. Temporary columns never collide with the caller's. Each
operator documents how it handles nulls, ties and duplicate rows.
"""
