"""Consistency checks across the warehouse layers and the published export."""
