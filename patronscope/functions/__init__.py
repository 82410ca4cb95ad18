"""Spark SQL expression builders. Each takes and returns SQL strings and does not trigger a Spark job.

A SQL string of any length is sent to the JVM in one call, whereas every ``Column`` operator makes a separate
call. This overhead matters in model fitting, which builds a new plan on every iteration.
"""
