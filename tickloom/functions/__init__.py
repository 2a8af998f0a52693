"""Column expressions shared by the operators: price arithmetic, timestamps and string parsing."""
