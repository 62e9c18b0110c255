"""Operators that prepare and audit text corpora for language-model training."""
