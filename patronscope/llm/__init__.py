"""Text corpus preparation for language model training.

Operators read only their documented columns and ignore the rest. Those that return documents pass all columns
through unchanged. Null text is treated as empty, and text is never truncated. Nothing else in the library depends
on this package.
"""
