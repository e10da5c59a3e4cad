"""Prepare text corpora for language models: extract, filter, deduplicate, mix, shard and tokenize.

No other part of the library imports this package, and it is the only one that requires ``tokenizers`` and ``xxhash``.
"""
