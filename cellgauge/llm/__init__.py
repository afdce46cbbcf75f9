"""Text corpus preparation for language model training: filtering, deduplication, tokenization and packaging.

Nothing else in the library depends on this package. Operators select only the columns they need, so extra
input columns have no effect and cannot cause name collisions.
"""
