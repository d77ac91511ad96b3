"""Scalar expression builders that take and return Spark SQL strings.

The expressions are applied to dozens of columns at a time. Composing them as strings sends a whole
projection to the JVM in one call, where it runs as generated code.
"""
