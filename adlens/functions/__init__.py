"""Column expressions shared by the jobs.

Everything here returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it runs inside the JVM under whole-stage code generation.
"""
