"""Operators that clean, score, mix and encode a text corpus for model training."""
