"""Domain-independent utilities: skew-aware joins, ordering, graph algorithms and shared storage."""
