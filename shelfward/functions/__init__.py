"""Scalar Spark SQL expression builders.

Each function takes SQL expression strings, such as column names, and returns an expression string
for use in ``selectExpr``, ``where`` or ``expr``. All expressions are evaluated in the JVM.
"""
