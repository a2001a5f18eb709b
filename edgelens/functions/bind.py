"""Bind a column value once and use it many times inside one expression.

Helpers that build a column from the same sub-expression several times make
Catalyst copy that sub-expression into every use; nested helpers multiply the
copies and the plan grows exponentially. ``let`` evaluates ``value`` once and
passes it to ``body`` as a lambda variable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    return F.element_at(F.transform(F.array(value), body), 1)
