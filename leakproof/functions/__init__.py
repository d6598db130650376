"""Column expressions shared by the operators. All are built-in Spark expressions (no UDFs)."""

from leakproof.functions.columns import (
    MISSING_TOKENS,
    category_text,
    finite_or_null,
    is_boolean_type,
    is_float_type,
    is_missing,
    is_numeric_type,
    numeric_text,
    present,
    quote,
    safe_corr,
)

__all__ = [
    "MISSING_TOKENS",
    "category_text",
    "finite_or_null",
    "is_boolean_type",
    "is_float_type",
    "is_missing",
    "is_numeric_type",
    "numeric_text",
    "present",
    "quote",
    "safe_corr",
]
