"""Operators that prepare a training corpus: extract, filter, deduplicate, redact, mix, format and encode.

Unless documented otherwise, null text is treated as empty, text is never truncated, and empty input
produces empty output. Columns added by an operator overwrite input columns with the
same name; all other columns pass through.
"""
