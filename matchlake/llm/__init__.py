"""Preparing text corpora for language-model training: filtering, removing copies,
mixing, tokenising, packing and formatting documents."""
