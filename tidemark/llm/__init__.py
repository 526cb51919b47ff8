"""Corpus operators for language-model training data: scoring, filtering,
deduplication, decontamination, archiving, formatting and packing."""
