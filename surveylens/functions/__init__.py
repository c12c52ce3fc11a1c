"""Column expressions and small DataFrame kernels shared by the operators."""

from surveylens.functions.columns import (
    as_text,
    discrete_long,
    is_missing,
    nan_to_null,
    numeric_long,
    one_row_join,
)

__all__ = ["as_text", "discrete_long", "is_missing", "nan_to_null", "numeric_long",
           "one_row_join"]
