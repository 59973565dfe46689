"""Training data preparation for language models: extraction, filtering, deduplication, mixing and tokenization.

Nothing else in the library depends on this package. Operators take input column names as
parameters. Those that return their input rows pass all other columns through, regardless of
name, and only overwrite their documented output columns.
"""
