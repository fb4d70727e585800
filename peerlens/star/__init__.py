"""The published star schema and the measures defined on it."""
