"""Projection and schema helpers: spec-driven select lists with allow-listed
functions, property-name lists with wildcards, public ids, validity bounds,
localized-text merges, shorthand equality filters and schema evolution."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terracat.operators.aggregations import ALLOWED_AGGREGATES

# Scalar functions a select spec may apply, by name.
ALLOWED_TRANSFORMS = {
    "upper": lambda c: F.upper(c),
    "lower": lambda c: F.lower(c),
    "trim": lambda c: F.trim(c),
    "to_date": lambda c, fmt=None: F.to_date(c, fmt) if fmt else F.to_date(c),
    "to_timestamp": lambda c, fmt=None: F.to_timestamp(c, fmt) if fmt else F.to_timestamp(c),
    "to_char": lambda c, fmt: F.date_format(c, fmt),
    "date_trunc": lambda c, unit: F.date_trunc(unit, c),
    "extract": lambda c, part: F.extract(F.lit(part), c),
    "coalesce": lambda c, *others: F.coalesce(c, *[F.lit(o) for o in others]),
    "nullif": lambda c, v: F.nullif(c, F.lit(v)),
    "greatest": lambda c, *others: F.greatest(c, *[F.lit(o) for o in others]),
    "least": lambda c, *others: F.least(c, *[F.lit(o) for o in others]),
}


@dataclass
class FieldSelection:
    """One entry of a select list: field, optional alias, transformation (with
    arguments) and aggregation, each checked against the allow-lists."""
    field: str
    alias: str | None = None
    transformation: str | None = None
    transform_args: tuple = ()
    aggregation: str | None = None


def _selection_column(df: DataFrame, s: FieldSelection) -> Column:
    if s.field != "*" and s.field not in df.columns:
        raise ValueError(f"unknown field {s.field!r}; valid fields: {sorted(df.columns)}")
    c = F.lit(1) if s.field == "*" else F.col(s.field)
    if s.transformation:
        if s.transformation not in ALLOWED_TRANSFORMS:
            raise ValueError(f"transformation {s.transformation!r} is not allowed")
        c = ALLOWED_TRANSFORMS[s.transformation](c, *s.transform_args)
    if s.aggregation:
        if s.aggregation not in ALLOWED_AGGREGATES:
            raise ValueError(f"aggregation {s.aggregation!r} is not allowed")
        c = ALLOWED_AGGREGATES[s.aggregation](None if s.field == "*" else c)
    return c.alias(s.alias or (s.field if s.field != "*" else s.aggregation or "value"))


def select_spec(df: DataFrame, selections: list[FieldSelection], group_by: list[str] | None = None) -> DataFrame:
    """Apply a select list; with aggregations, group by ``group_by`` (a global aggregate when empty)."""
    cols = [_selection_column(df, s) for s in selections]
    if any(s.aggregation for s in selections):
        plain = [s for s in selections if not s.aggregation]
        if {s.field for s in plain} - set(group_by or []):
            raise ValueError("non-aggregated fields must be grouped")
        return df.groupBy(*(group_by or [])).agg(*[c for c, s in zip(cols, selections) if s.aggregation])
    return df.select(*cols)


# Names that refer to the geometry in a requested property list.
GEOMETRY_ALIASES = ("geometry", "geom", "the_geom", "shape")


def resolve_property_list(available: list[str], requested: list[str] | None, geometry_columns: list[str]) -> list[str]:
    """Columns for a requested property list: ``*`` (or none) means all non-geometry
    columns, ``prefix.*`` all columns under a struct prefix, names are kept in
    request order without repeats; geometry is dropped unless named by an alias."""
    want_geometry = False
    out: list[str] = []
    for name in requested or ["*"]:
        if name in GEOMETRY_ALIASES:
            want_geometry = True
            continue
        if name == "*":
            out += [c for c in available if c not in geometry_columns]
        elif name.endswith(".*"):
            prefix = name[:-2]
            out += [c for c in available if c == prefix or c.startswith(prefix + ".")]
        elif name in available:
            out.append(name)
        else:
            raise ValueError(f"unknown property {name!r}; valid names: {sorted(available)}")
    if want_geometry:
        out += geometry_columns
    return list(dict.fromkeys(out))


def public_id(external_id: str = "external_id", row_id: str = "feature_uid") -> Column:
    """The id shown to users: the source's external id, else the stored row id."""
    return F.coalesce(F.col(external_id), F.col(row_id))


def validity_bounds(valid_from: str = "valid_from", valid_to: str = "valid_to") -> Column:
    """struct<start_datetime, end_datetime> of a half-open validity; open bounds are null."""
    return F.struct(F.col(valid_from).alias("start_datetime"), F.col(valid_to).alias("end_datetime"))


def merge_localized(old: Column, new: Column) -> Column:
    """Merge a localized-text update: languages in the update replace or add, others are kept."""
    merged = F.map_zip_with(F.coalesce(old, F.create_map().cast("map<string,string>")),
                            F.coalesce(new, F.create_map().cast("map<string,string>")),
                            lambda k, a, b: F.coalesce(b, a))
    return F.when(old.isNull() & new.isNull(), F.lit(None).cast("map<string,string>")).otherwise(merged)


def equality_filter(df: DataFrame, pairs: dict[str, Any], queryable: list[str] | None = None) -> Column:
    """Conjunction of ``name = value`` pairs; names outside ``queryable`` are rejected."""
    allowed = set(queryable if queryable is not None else df.columns)
    unknown = sorted(set(pairs) - allowed)
    if unknown:
        raise ValueError(f"unknown query parameters {unknown}; valid names: {sorted(allowed)}")
    return reduce(lambda a, b: a & b, [F.col(k) == F.lit(v) for k, v in pairs.items()], F.lit(True))


# Type promotions allowed by schema evolution (narrow to wide).
PROMOTIONS = {("int", "bigint"), ("float", "double"), ("int", "double"), ("bigint", "double")}


def evolve_schema(df: DataFrame, changes: list[tuple]) -> DataFrame:
    """Apply ('add', name, type), ('rename', old, new), ('drop', name) and
    ('promote', name, type) in order; only widening promotions are allowed."""
    for change in changes:
        kind = change[0]
        if kind == "add":
            if change[1] in df.columns:
                raise ValueError(f"column {change[1]!r} exists")
            df = df.withColumn(change[1], F.lit(None).cast(change[2]))
        elif kind == "rename":
            if change[1] not in df.columns or change[2] in df.columns:
                raise ValueError(f"cannot rename {change[1]!r} to {change[2]!r}")
            df = df.withColumnRenamed(change[1], change[2])
        elif kind == "drop":
            df = df.drop(change[1])
        elif kind == "promote":
            current = dict(df.dtypes)[change[1]]
            if (current, change[2]) not in PROMOTIONS:
                raise ValueError(f"cannot promote {current} to {change[2]}")
            df = df.withColumn(change[1], F.col(change[1]).cast(change[2]))
        else:
            raise ValueError(f"unknown schema change {kind!r}")
    return df


def reconcile_declared(df: DataFrame, declared: list[str]) -> tuple[list[str], list[str]]:
    """(declared fields present in the table, declared fields missing from it)."""
    present = [c for c in declared if c in df.columns]
    return present, [c for c in declared if c not in df.columns]
