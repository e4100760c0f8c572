"""Structured Streaming jobs over arriving invoice-line exports and the customer change feed."""
