"""Detection of periodic runs (consecutively repeated word sequences) in text."""
