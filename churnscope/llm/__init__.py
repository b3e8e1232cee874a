"""Text operators for preparing language-model training data.

Each module holds one operator; ``jobs`` applies them to the tables of a data
folder. Operators take DataFrames or columns, so callers keep their own schema.
"""
