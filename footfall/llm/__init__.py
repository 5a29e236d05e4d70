"""Operators that turn raw text into training data for language models.

Nothing else in the library imports this package. Throughout the package, null text is treated as
empty, invalid UTF-8 bytes are treated as U+FFFD, and ids may be null or duplicated.
"""
