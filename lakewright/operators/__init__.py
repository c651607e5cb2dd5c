"""Domain-agnostic DataFrame operators, all robust to key skew."""
