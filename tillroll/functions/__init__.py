"""Column expressions shared by the operators: exact decimals, text, calendar and labels."""
