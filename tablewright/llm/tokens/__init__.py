"""Byte-level BPE: counting, encoding and decoding tokens with a given vocabulary."""
