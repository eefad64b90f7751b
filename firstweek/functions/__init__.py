"""Column expressions shared by the operators: rule predicates, exact rounding, text parsing, decryption."""
