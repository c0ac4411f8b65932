"""Column-level building blocks: each returns a Spark ``Column`` expression.

Everything here stays inside the JVM (built-in functions and higher-order
functions), so it runs in whole-stage code generation or the interpreted
expression path without a Python round trip.
"""
