"""Column expressions shared by the operators."""

from callscope.functions.calls import CALL_MARK, is_call
from callscope.functions.periods import DEFAULT_AS_OF, boundary, boundary_col, in_period, to_date

__all__ = ["CALL_MARK", "DEFAULT_AS_OF", "boundary", "boundary_col", "in_period", "is_call", "to_date"]
