"""Running totals over ordered groups of any length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Places summed up in one window are at most two to the power of this.
SPAN_BITS = 12


def totals_before(parts: DataFrame, group: str, place: str, values: list[str],
                  total: Callable[[Column], Column] = F.sum) -> DataFrame:
    """``parts`` with, for each of ``values``, its total over all smaller places of the group
    as ``<value>_before`` (0 for the first place). ``place`` holds whole numbers, each at most
    once in a group; ``total`` is F.sum or F.bit_xor.

    Long groups are summed up by stretches of places, these by longer stretches and so on, so
    no window ever holds more than a few thousand rows of a group.
    """
    least, most = parts.agg(F.min(place), F.max(place)).first()
    return _totals(parts, group, place, values, total, least or 0, most or 0)


def _totals(parts, group, place, values, total, least, most):
    small = most - least < 1 << SPAN_BITS
    stretch = F.shiftright(F.col(place), SPAN_BITS)
    earlier = Window.partitionBy(group, *([] if small else [stretch])).orderBy(place) \
        .rowsBetween(Window.unboundedPreceding, -1)
    inner = parts.select("*", *[F.coalesce(total(F.col(v)).over(earlier), F.lit(0)).alias(f"{v}_before") for v in values])
    if small:
        return inner
    longer = parts.groupBy(group, stretch.alias(place)).agg(*[total(F.col(v)).alias(v) for v in values])
    outer = _totals(longer, group, place, values, total, least >> SPAN_BITS, most >> SPAN_BITS) \
        .select(F.col(group).alias("outer_group"), F.col(place).alias("outer_place"),
                *[F.col(f"{v}_before").alias(f"{v}_outer") for v in values])

    def both(value: str) -> Column:
        near, far = F.col(f"{value}_before"), F.col(f"{value}_outer")
        return near.bitwiseXOR(far) if total is F.bit_xor else near + far

    return inner.join(outer, F.col(group).eqNullSafe(F.col("outer_group")) & (stretch == F.col("outer_place"))) \
        .select(*parts.columns, *[both(v).alias(f"{v}_before") for v in values])
