"""Shared fragments of the DuckDB reference SQL used by the job tests."""

from __future__ import annotations

# Features with their properties parsed (null when malformed) and a live flag.
FEATURES_CTE = """
fj AS (
  SELECT *, CASE WHEN json_valid(properties) THEN properties::JSON END AS pj,
         (deleted_at IS NULL AND lifecycle_status IS NULL) AS is_live
  FROM features
)"""


def jstr(doc: str, key: str) -> str:
    """JSON string member or NULL."""
    return f"(CASE WHEN json_type({doc}, '$.{key}') = 'VARCHAR' THEN json_extract_string({doc}, '$.{key}') END)"


def jnum(doc: str, key: str) -> str:
    """JSON number member as DOUBLE or NULL."""
    return (f"(CASE WHEN json_type({doc}, '$.{key}') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') "
            f"THEN json_extract({doc}, '$.{key}')::DOUBLE END)")


def jint(doc: str, key: str) -> str:
    return (f"(CASE WHEN json_type({doc}, '$.{key}') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT') "
            f"THEN json_extract({doc}, '$.{key}')::BIGINT END)")


def jtext(doc: str, key: str) -> str:
    """String without quotes, other JSON values as text; NULL when absent or JSON null."""
    return (f"(CASE WHEN json_type({doc}, '$.{key}') = 'NULL' THEN NULL "
            f"WHEN json_type({doc}, '$.{key}') = 'VARCHAR' THEN json_extract_string({doc}, '$.{key}') "
            f"ELSE json_extract({doc}, '$.{key}')::VARCHAR END)")


def geohash_sql(lon: str, lat: str, precision: int) -> str:
    """Geohash of (lon, lat) by the same cell-index rule as the Spark expression."""
    total = 5 * precision
    nlon, nlat = (total + 1) // 2, total // 2
    li = f"LEAST(FLOOR(({lon} + 180.0) / 360.0 * {float(1 << nlon)}), {(1 << nlon) - 1})::BIGINT"
    ai = f"LEAST(FLOOR(({lat} + 90.0) / 180.0 * {float(1 << nlat)}), {(1 << nlat) - 1})::BIGINT"
    terms = []
    for b in range(total):
        src, nb = (li, nlon) if b % 2 == 0 else (ai, nlat)
        terms.append(f"(((({src}) >> {nb - 1 - b // 2}) & 1) << {total - 1 - b})")
    code = "(" + " | ".join(terms) + ")"
    chars = [f"substring('0123456789bcdefghjkmnpqrstuvwxyz', (({code} >> {5 * (precision - 1 - i)}) & 31)::INT + 1, 1)"
             for i in range(precision)]
    return "(" + " || ".join(chars) + ")"


def tile_x_sql(lon: str, z: int) -> str:
    n = 1 << z
    return f"LEAST(GREATEST(FLOOR((LEAST(GREATEST({lon}, -180.0), 180.0) + 180.0) / 360.0 * {n}), 0), {n - 1})::INT"


def tile_y_sql(lat: str, z: int, log_form: bool = False) -> str:
    n = 1 << z
    rad = f"radians(LEAST(GREATEST({lat}, -85.0511287798), 85.0511287798))"
    merc = f"ln(tan({rad}) + 1.0 / cos({rad}))" if log_form else f"asinh(tan({rad}))"
    return f"LEAST(GREATEST(FLOOR((1.0 - {merc} / pi()) / 2.0 * {n}), 0), {n - 1})::INT"
