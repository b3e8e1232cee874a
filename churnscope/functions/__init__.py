"""Column expressions: money and rates, features, CSV fields and display labels.

Everything here returns a ``Column`` built from built-in Spark functions, so it
runs inside whole-stage code generation with no Python in the row path.
"""
