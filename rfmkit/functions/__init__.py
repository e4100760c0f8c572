"""Column-level helpers: exact money arithmetic, dates and rule tables."""
