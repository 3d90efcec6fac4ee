"""Prepare text corpora for training language models: filter, deduplicate, score, mix and pack.

The edge-case handling described in ``documents`` applies to every operator in this package.
"""
