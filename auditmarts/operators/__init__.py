"""Domain-agnostic DataFrame operators: joins, sequences, trees, checks and merges."""
