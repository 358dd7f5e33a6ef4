"""Text corpus preparation for language model training: filtering, deduplication, mixing and output formats.

Nothing else in the library depends on this package.
"""
