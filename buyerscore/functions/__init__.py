"""Column functions that take column names and return built-in Spark expressions, with no UDFs.

Larger expressions are written as Spark SQL strings, which need one JVM call per expression instead
of one per operator. This keeps planning fast even when ratings are computed in every micro-batch.
"""
