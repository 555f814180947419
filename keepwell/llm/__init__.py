"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents, vectors or chat turns:
licence scans, quality rules, tokenizing, set-similarity joins, toxicity scores,
near-duplicate vectors, chat formatting, importance resampling, source mixing and
line deduplication. ``wordhash`` and ``components`` hold what several of them share.
"""
