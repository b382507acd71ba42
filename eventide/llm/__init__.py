"""Preparation of training text: scoring, filtering, deduplication, private
data, extraction from web pages, tokens, packing and vector search."""
