"""Operators that prepare text corpora for language-model training.

Each module is one operator over ordinary DataFrames: chat formatting, web archives, language
identification, token counts, encoding, near-duplicates, fingerprints, text quality, secrets,
benchmark decontamination, exact duplicates, phrases and differences between sources.
"""
