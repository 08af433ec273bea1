"""Operators that prepare text corpora for training: dedup, filtering, scanning, encoding, packing."""
