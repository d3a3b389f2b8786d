"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. Unless documented otherwise, they preserve the input columns
and add result columns, overwriting any with the same name. Nothing else in the library depends on
this package.
"""
