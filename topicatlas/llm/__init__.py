"""Operators that prepare text for language-model training.

Near-duplicate detection, page text extraction, quality and toxicity models,
nearest-neighbour search, licence scans, language-model scoring, source
mixing and piece tokenization.  Nothing else in the library imports this
subpackage.
"""
