"""Text corpus preprocessing for language model training: cleaning, deduplication and encoding.

Nothing else in the library depends on this package.
"""
