"""Text corpus preprocessing for language-model training.

Operators take a DataFrame with ``doc_id`` and ``text`` and ignore all other columns, regardless of
name. Unless documented otherwise, null text is treated as empty, each row produces its own result
even if its ID is null or duplicated, text is never truncated, and empty input produces empty
output.

Nothing else in the library depends on this package.
"""
