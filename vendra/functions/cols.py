"""Small helpers shared by the expression modules."""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Union[Column, str]


def as_col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c
