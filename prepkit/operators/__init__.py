"""General-purpose DataFrame operators.

They share these conventions:

- NaN and null are both treated as missing, and rows with a missing group key belong to no group.
- Operators that learn from data have a ``fit`` step, whose small result can be applied to any table.
- A ``weight`` column holds positive integer frequency weights: each row counts that many times.
- Names that start with an underscore are reserved for temporary columns.
"""
