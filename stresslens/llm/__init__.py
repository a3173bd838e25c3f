"""Operators for preparing training data for language models: duplicates,
tokens, personal data, toxicity, search, source mixing, licenses, quality."""
