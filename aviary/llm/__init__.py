"""Operators that prepare text, page and embedding corpora for language-model training."""
