"""Column expressions built from Spark's built-in functions.

Nothing here runs Python per row: every function returns a ``Column`` that
Spark evaluates in the JVM, so the same expressions serve batch jobs and
streaming queries.
"""
