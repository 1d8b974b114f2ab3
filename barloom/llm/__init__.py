"""Operators that turn raw text into training data for language models.

Unless its docstring says otherwise, every operator follows these rules:

- Null text is treated as an empty string, and texts are never truncated.
- Every input row produces its own result, including duplicates and rows with a null id. Empty input gives empty output.
- Extra input columns never cause conflicts. When passed through, any that share an output column's name are replaced.
- Intermediate tables are written to the session's checkpoint directory, so losing an executor reruns only its active tasks.

Nothing else in the library depends on this package.
"""
