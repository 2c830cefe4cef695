"""Column expressions: JSON bodies, clock fields, money, masks and text tokens."""
