"""Operators for preparing text to train language models on: deduplication, benchmark
decontamination, licence lookup, quality, language, personal data, toxicity and mixing."""
