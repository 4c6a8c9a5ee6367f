"""Operators for preparing language-model training data: scoring, filtering,
de-duplication, fingerprints, tokenisation and packing of documents."""
