"""Provider benchmarking against peers of the same specialty and year."""
