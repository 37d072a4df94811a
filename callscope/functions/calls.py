"""What counts as a call."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A message opens a call when its operation name contains this text,
# case-sensitive and anywhere in the name (InitialDPArg, InitialDPSMSArg,
# CapInitialDP, ...).
CALL_MARK = "InitialDP"


def is_call(component: Column | str = "component", mark: str = CALL_MARK) -> Column:
    """True when the operation name contains ``mark``; NULL for a NULL name.

    NULL behaves as false in filters and in ``count_if``.  Catalyst turns the
    equivalent ``LIKE '%InitialDP%'`` into the same ``Contains`` predicate.
    """
    col = F.col(component) if isinstance(component, str) else component
    return col.contains(mark)
