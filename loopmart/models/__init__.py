"""Models trained on deduplicated readings."""
