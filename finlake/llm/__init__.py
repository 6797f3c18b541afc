"""Preparation of language-model training data: scoring, de-duplication, filtering,
tokenization, chat formatting and packing of text tables."""
