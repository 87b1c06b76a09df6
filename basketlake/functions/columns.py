"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the movement classification, in the order they are tested.
RETURN = "return"
ZERO_VALUE = "zero_value"
SALE = "sale"
MOVEMENT_TYPES = (SALE, RETURN, ZERO_VALUE)

# Signed measures of a sales line.
MEASURES = ("ct_facturada_signo", "vr_neto_factura_posicion_signo", "vr_venta_soles_sin_flete")

# Separator between holiday names that fall on one date, and between the two
# products of a pair label.
HOLIDAY_NAME_SEPARATOR = " | "
PAIR_LABEL_ARROW = " → "


def nan_to_null(column: str | Column) -> Column:
    """A double with NaN replaced by null (NaN is a value to Spark, not a null)."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def midnight(column: str | Column) -> Column:
    """A date (or time) as the time without zone at midnight of that day.

    The cast is ANSI, so a value that cannot be read as a date fails the job.
    """
    c = F.col(column) if isinstance(column, str) else column
    return c.cast("date").cast("timestamp_ntz")


def movement_type(*measures: str | Column) -> Column:
    """'return' if any measure is negative, else 'zero_value' if any is zero, else 'sale'.

    Null measures satisfy no comparison, so a line whose measures are all null
    is a sale; -0.0 equals 0.
    """
    cols = [F.col(m) if isinstance(m, str) else m for m in (measures or MEASURES)]
    negative = F.lit(False)
    zero = F.lit(False)
    for c in cols:
        negative = negative | F.coalesce(c < 0, F.lit(False))
        zero = zero | F.coalesce(c == 0, F.lit(False))
    return F.when(negative, F.lit(RETURN)).when(zero, F.lit(ZERO_VALUE)).otherwise(F.lit(SALE))


def is_sale(column: str = "movement_type") -> Column:
    return F.col(column) == F.lit(SALE)


def zero_if_null_sum(column: str) -> Column:
    """Sum that skips nulls and gives 0 (not null) when every value is null."""
    return F.coalesce(F.sum(column), F.lit(0.0))


def recommendation_score(confidence: str, lift: str, together: str) -> Column:
    """confidence * lift * ln(1 + invoices together)."""
    return F.col(confidence) * F.col(lift) * F.log1p(F.col(together).cast("double"))


def pair_label(left: str, right: str) -> Column:
    return F.concat(F.col(left), F.lit(PAIR_LABEL_ARROW), F.col(right))


def weekday_name(date_column: Column) -> Column:
    """Full English day name, 'Monday' .. 'Sunday'."""
    return F.date_format(date_column, "EEEE")


def is_weekend(date_column: Column) -> Column:
    """Saturday or Sunday (``weekday`` counts Monday as 0)."""
    return F.weekday(date_column) >= 5
