"""Column expressions: time arithmetic, window metrics, payload fields and report lines."""
