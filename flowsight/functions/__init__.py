"""Column expressions shared by the operators: labels, names, timestamps, hashing."""
