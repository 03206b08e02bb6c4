"""Operators that clean, score, deduplicate, shard and pack text corpora for language-model training."""
