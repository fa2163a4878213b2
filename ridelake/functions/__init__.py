"""Column expressions: casts, keys, time arithmetic, code labels and JSON codecs.

All of them are native Spark expressions, so they stay inside whole-stage
code generation; none evaluates Python per row.
"""
