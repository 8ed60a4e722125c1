"""Preparation of training text for language models: filtering, deduplication,
mixing, scoring, tokenising and packing of document collections.

Every module works on a ``documents`` table (doc_id, text, ...) and stands on
its own; ``corpus_pipeline.py`` at the top of the repository chains five of them.
"""
