"""Text corpus preparation for language-model training: filtering, deduplication, mixing, formatting and packing.

Nothing else in the library depends on this package. Unless documented otherwise, an operator returns its input
rows and columns with result columns added, overwriting any input column of the same name.
"""
