"""Column expressions: bounded text, date reading, half-even amounts, audit times, missing tokens."""
