"""Readers: topic records (broker or file export), relational tables and
documentation trees."""
