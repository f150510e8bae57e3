"""Spark SQL expression builders.

These functions take and return SQL strings for ``selectExpr``, ``where`` and ``expr``. A SQL
string needs one JVM round trip per column instead of one per operator. With hundreds of columns
per table, this builds query plans about ten times faster than ``Column`` objects.
"""
