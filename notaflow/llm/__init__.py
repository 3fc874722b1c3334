"""Preparation of text corpora for language-model training.

Each module is one operation on a table of documents (``doc_id``, ``text``,
``lang``, ``source``): deduplication by text, lines and fingerprints, language,
quality and toxicity scores, secret scanning, mixing and packing.
"""
