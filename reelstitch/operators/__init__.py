"""Domain-agnostic DataFrame operators that take keys and rules as parameters."""
