"""Corpus preparation for language-model training: one module per operator, all built on DataFrames."""
