"""Column-level functions: every one returns a ``Column`` built from Spark's
built-in expressions, so it stays inside whole-stage code generation."""
