"""Column helpers: every function returns a native Spark ``Column``."""
