"""Prepare text for language model training: filter, deduplicate, scrub, mix and tokenize it.

Documents are rows with ``doc_id`` and ``text`` columns. Unless documented otherwise, an operator
returns its input rows with output columns added. Null text is treated as empty, texts are
processed in full, duplicate rows and null IDs are preserved, empty input produces empty output,
and an output column replaces any input column with the same name.
"""
