"""Operators that prepare training data for language models: search,
sharding, language and quality scores, tokens, near-duplicates, source mixing,
preference pairs and licence scans, each over DataFrames of any size."""
