"""Operators that clean, deduplicate, mix and encode text for model training."""
