"""Column expressions that parse raw cells and free text into typed values."""
