"""Data profiling for the warehouse layers, the benchmark and the model features."""
