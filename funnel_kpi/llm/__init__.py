"""Preparation of text corpora for language-model training: cleaning, near-duplicate and
benchmark removal, scoring, token counts, mixing and sharding, as Spark jobs."""
