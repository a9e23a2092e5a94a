"""Preparation of text corpora for language-model training: duplicates,
personal data, quality, toxicity, tokens and packed sequences."""
