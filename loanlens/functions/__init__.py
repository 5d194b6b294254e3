"""Row-level expressions, built as Spark SQL strings.

Each function takes SQL expressions and returns one, for use with ``selectExpr`` or ``F.expr``. Using strings
lets feature definitions be plain module constants, and a projection of several hundred columns needs
one JVM call per column instead of one per operator.
"""
