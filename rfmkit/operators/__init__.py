"""Operators Spark lacks as built-ins: exact distributed ranking and sketches."""
