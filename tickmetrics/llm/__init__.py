"""Operators for preparing text corpora: archives, near-duplicate joins, packing,
sharding, quality rules, language, chat templates, decontamination, personal
data and token counts."""
