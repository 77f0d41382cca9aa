"""Text corpus preprocessing for language model training.

The operators take DataFrames; ``jobs`` applies each of them to a whole table. Nothing else in
blocktime depends on this package.
"""
