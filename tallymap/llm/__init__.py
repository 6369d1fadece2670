"""Text corpus preprocessing for language-model training: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame. Those that add columns overwrite existing columns of the same name and pass all others
through, regardless of name. Those that return a new table ignore unused input columns.
"""
