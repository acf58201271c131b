"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, each operator returns its input rows with its output columns added.
Input columns with the same name are overwritten, and all others pass through. IDs are integers.
Null text is treated as empty. Texts are processed in full, regardless of length.
Duplicate rows are preserved, and empty input produces empty output.
"""
