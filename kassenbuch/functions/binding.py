"""Evaluate an expression once and reuse it inside a larger one."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(v)`` with ``v`` bound to ``value`` as a lambda variable.

    Catalyst inlines a projected column wherever it is used: into a lambda that runs once
    per array element, or into a pushed-down filter, where no common-subexpression
    elimination happens. A lambda-bound value is computed once per evaluation of the
    enclosing expression wherever that expression ends up.
    """
    return F.get(F.transform(F.array(value), body), 0)
