"""Predicates: a JSON predicate spec compiled to Columns, CQL2 LIKE and
temporal predicates, validity, boxes, distance and row-level access.

Predicates become ordinary Column expressions, so Catalyst pushes the parts on
plain columns (bbox fields, lon/lat, timestamps) into the Parquet scan and
evaluates the rest in generated code.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field
from functools import reduce
from typing import Any, Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terracat.functions import geo

Resolver = Callable[[str], Column]


# ------------------------------------------------------------ predicate spec
def compile_predicate(spec: Any, resolve: Resolver) -> Column:
    """Compile a CQL2-JSON style tree into a Column.

    Nodes are ``{"op": name, "args": [...]}``; ``{"property": name}`` refers to
    a field through ``resolve``; other values are literals. Supported: and, or,
    not, = <> < <= > >=, in, between, isNull, like (with ``casei``).
    SQL three-valued logic applies: a filter keeps rows where the tree is true.
    """
    if isinstance(spec, dict) and "property" in spec:
        return resolve(spec["property"])
    if isinstance(spec, dict) and "casei" in spec:
        return F.lower(compile_predicate(spec["casei"], resolve))
    if not isinstance(spec, dict) or "op" not in spec:
        return F.lit(spec)
    op, args = spec["op"].lower(), spec.get("args", [])
    sub = [compile_predicate(a, resolve) if not isinstance(a, list) else a for a in args]
    if op == "and":
        return reduce(lambda a, b: a & b, sub)
    if op == "or":
        return reduce(lambda a, b: a | b, sub)
    if op == "not":
        return ~sub[0]
    binary = {"=": "__eq__", "<>": "__ne__", "<": "__lt__", "<=": "__le__", ">": "__gt__", ">=": "__ge__"}
    if op in binary:
        return getattr(sub[0], binary[op])(sub[1])
    if op == "in":
        return sub[0].isin(*args[1])
    if op == "between":
        return sub[0].between(sub[1], sub[2])
    if op == "isnull":
        return sub[0].isNull()
    if op == "like":
        pattern = args[1]
        casei = isinstance(pattern, dict) and "casei" in pattern
        text = pattern["casei"] if casei else pattern
        return cql_like(sub[0], text, case_insensitive=casei or isinstance(args[0], dict) and "casei" in args[0])
    raise ValueError(f"unsupported predicate operator: {op}")


# ---------------------------------------------------------------- CQL2 LIKE
def like_to_regex(pattern: str, case_insensitive: bool = False) -> str:
    """CQL2 LIKE pattern to an anchored Java regex.

    ``%`` matches any run, ``.`` exactly one character, a backslash escapes the
    next character; everything else (``_`` included) is literal.
    """
    if case_insensitive:
        pattern = pattern.lower()
    out, i = [], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            out.append(re.escape(pattern[i + 1]))
            i += 2
            continue
        out.append(".*" if ch == "%" else "." if ch == "." else re.escape(ch))
        i += 1
    return "(?s)^" + "".join(out) + "$"


def cql_like(value: Column, pattern: str, case_insensitive: bool = False) -> Column:
    target = F.lower(value) if case_insensitive else value
    return target.rlike(like_to_regex(pattern, case_insensitive))


# ----------------------------------------------------- temporal predicates
UNDEFINED_FOR_INSTANTS = ("meets", "metby", "ends", "endedby")


def temporal_predicate(name: str, t: Column, low, high) -> Column:
    """CQL2 temporal predicate between an instant column and the interval [low, high]."""
    lo, hi = F.lit(low), F.lit(high)
    table = {
        "before": t < lo,
        "after": t > hi,
        "tequals": t == lo,
        "disjoint": ~((lo <= t) & (t <= hi)),
        "toverlaps": (lo <= t) & (t <= hi),
        "overlappedby": (lo <= t) & (t <= hi),
        "begins": t == lo,
        "begunby": t == hi,
        "during": (lo < t) & (t < hi),
        "tcontains": (lo < t) & (t < hi),
    }
    key = name.lower().replace("t_", "")
    if key in UNDEFINED_FOR_INSTANTS:
        raise ValueError(f"temporal predicate {name!r} is not defined for an instant")
    if key not in table:
        raise ValueError(f"unknown temporal predicate {name!r}")
    return table[key]


# ---------------------------------------------------------------- validity
def valid_at(t, valid_from="valid_from", valid_to="valid_to") -> Column:
    """Half-open validity ``[from, to)`` contains the instant; null bounds are open."""
    vf, vt, tt = F.col(valid_from), F.col(valid_to), F.lit(t)
    return (vf.isNull() | (vf <= tt)) & (vt.isNull() | (tt < vt))


def valid_overlaps(a, b, valid_from="valid_from", valid_to="valid_to") -> Column:
    """Validity overlaps the query interval ``[a, b)``; null bounds are open."""
    vf, vt = F.col(valid_from), F.col(valid_to)
    return (vf.isNull() | (vf < F.lit(b))) & (vt.isNull() | (vt > F.lit(a)))


def interval_overlap_days(a, b, valid_from="valid_from", valid_to="valid_to") -> Column:
    lo = F.greatest(F.coalesce(F.col(valid_from), F.lit(a)), F.lit(a))
    hi = F.least(F.coalesce(F.col(valid_to), F.lit(b)), F.lit(b))
    return (F.unix_micros(hi) - F.unix_micros(lo)).cast("double") / 86_400_000_000.0


def datetime_in_interval(dt: Column, start: Column, end: Column, low, high) -> Column:
    """An item's instant lies in [low, high]; without one, its [start, end] range
    overlaps it (a null bound is open; all three null never match). ``low`` or
    ``high`` may be None for an interval that is open on that side."""
    def from_low(c: Column) -> Column:
        return F.lit(True) if low is None else c >= F.lit(low)

    def to_high(c: Column) -> Column:
        return F.lit(True) if high is None else c <= F.lit(high)

    instant = dt.isNotNull() & from_low(dt) & to_high(dt)
    ranged = dt.isNull() & (start.isNotNull() | end.isNotNull()) & (
        start.isNull() | to_high(start)) & (end.isNull() | from_low(end))
    return instant | ranged


# ---------------------------------------------------------------- distance
def within_distance(lon: Column, lat: Column, clon: float, clat: float, radius_m: float,
                    earth_radius: float = geo.EARTH_RADIUS_M) -> tuple[Column, Column]:
    """(predicate, distance) for points within ``radius_m`` of a centre.

    A degree box around the centre is added in front of the haversine test;
    its plain comparisons reach the Parquet scan as pushed filters.
    """
    dist = geo.haversine_m(lon, lat, F.lit(clon), F.lit(clat), earth_radius)
    dlat = math.degrees(radius_m / earth_radius) * 1.001 + 1e-9
    pre = lon.isNotNull() & lat.isNotNull() & lat.between(clat - dlat, clat + dlat)
    max_lat = min(89.999, abs(clat) + dlat)
    dlon = dlat / math.cos(math.radians(max_lat))
    if clon - dlon > -180 and clon + dlon < 180 and abs(clat) + dlat < 89.9:
        pre = pre & lon.between(clon - dlon, clon + dlon)
    return pre & (dist <= radius_m), dist


# ------------------------------------------------------- row-level access
@dataclass
class Clause:
    """One access clause: ``field`` resolved by the policy's resolver; ``op`` is
    'in' (value list; array fields match when any element does), 'lte', 'gte'
    or 'between'."""
    field: str
    op: str
    value: Any


@dataclass
class AccessPolicy:
    scope: str
    collection_id: str
    allow: list[Clause] = field(default_factory=list)
    deny: list[Clause] = field(default_factory=list)
    allow_all: bool = False
    deny_all: bool = False


def _clause(c: Clause, resolve: Callable[[str], tuple[Column, bool]]) -> Column:
    col, is_array = resolve(c.field)
    if c.op == "in":
        values = list(c.value)
        if is_array:
            pred = F.exists(col, lambda e: e.isin(*values))
        else:
            pred = col.isin(*values)
    elif c.op == "lte":
        pred = col <= F.lit(c.value)
    elif c.op == "gte":
        pred = col >= F.lit(c.value)
    elif c.op == "between":
        pred = col.between(F.lit(c.value[0]), F.lit(c.value[1]))
    else:
        raise ValueError(f"unsupported access operator {c.op!r}")
    return F.coalesce(pred, F.lit(False))


def policy_predicate(p: AccessPolicy, resolve) -> Column:
    """not deny_all and (allow_all or any allow) and not any deny; unknown values are false."""
    if p.deny_all:
        return F.lit(False)
    allowed = F.lit(True) if p.allow_all else reduce(
        lambda a, b: a | b, [_clause(c, resolve) for c in p.allow], F.lit(False))
    denied = reduce(lambda a, b: a | b, [_clause(c, resolve) for c in p.deny], F.lit(False))
    return allowed & ~denied


def apply_access(df: DataFrame, policies: list[AccessPolicy], resolve, collection_col: str = "collection_id") -> DataFrame:
    """Rows visible under any scope, with the scope that admits them.

    Each scope's predicate is confined to its own collection, so a deny clause
    of one scope never hides rows of another.
    """
    scope = None
    for p in policies:
        cond = (F.col(collection_col) == p.collection_id) & policy_predicate(p, resolve)
        scope = F.when(cond, F.lit(p.scope)) if scope is None else scope.when(cond, F.lit(p.scope))
    return df.withColumn("scope", scope).filter(F.col("scope").isNotNull())
