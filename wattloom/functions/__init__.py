"""Column expressions: numbers, epoch times, period labels and strict JSON."""
