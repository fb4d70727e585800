"""Near-duplicate document detection and clustering."""
