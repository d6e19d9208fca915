"""Text corpus preprocessing for language model training.

Operators take DataFrames and select only the columns they need, so extra input columns never
cause name collisions. Nothing else in the library depends on this package.
"""
