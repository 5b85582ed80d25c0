"""Preparing text corpora for language models: tokens, filters, near copies, search and scores."""
