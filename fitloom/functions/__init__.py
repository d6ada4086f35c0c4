"""Scalar functions that take and return Spark SQL strings, for use in ``selectExpr``, ``where`` or ``expr``.

Feature tables contain hundreds of expressions. A SQL string needs one JVM call per expression,
whereas a tree of ``Column`` objects needs several calls per node.
"""
