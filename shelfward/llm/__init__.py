"""Prepare text corpora for LLM training: extraction, filtering, deduplication and packing.

Operators take DataFrames with the following columns. Other columns are ignored or passed through.

- documents: ``doc_id`` (an integer) and ``text``
- pages: ``page_id``, ``url`` and ``html``
- embeddings: ``vec_id`` (an integer), ``embedding`` and ``label``

Empty input produces an empty result. Each operator documents how it handles nulls and duplicates.
"""
