"""Operators that turn a text corpus into training data for language models.

Unless documented otherwise, each operator takes a DataFrame with a ``text`` column and returns the
same rows with result columns added. Null text is treated as empty. A result column overwrites an
input column of the same name; all other columns pass through unchanged, regardless of name or
content.

Nothing else in the library depends on this package.
"""
