"""Byte-level BPE encoding and decoding, with the corpus's frequent words compiled into a finite-state transducer."""
