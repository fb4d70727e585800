"""Spark SQL expression builders. They take and return SQL strings, so the expressions compose and run in the JVM."""
