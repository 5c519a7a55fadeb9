"""Type-aware access to JSON property documents stored as text.

A document is parsed once into a VARIANT (``try_parse_json``), so a null or
unparsable document reads as null everywhere. Accessors then distinguish a key
that is absent from one holding JSON null, and a JSON string from a JSON number,
which plain ``get_json_object`` cannot do. Everything stays a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
_NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(doc) -> Column:
    """Parse JSON text into a VARIANT; null when the text is null or malformed."""
    return F.try_parse_json(_c(doc))


def _path(key: str) -> str:
    parts = key.split(".")
    return "$" + "".join(f"['{p}']" for p in parts)


def member(v, key: str) -> Column:
    """The member at a dotted ``key`` as a VARIANT (SQL null when absent)."""
    return F.variant_get(_c(v), _path(key), "variant")


def json_type(v, key: str) -> Column:
    """Type name of a member: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    VOID (JSON null), ARRAY<..>, OBJECT<..>; SQL null when absent."""
    return F.schema_of_variant(member(v, key))


def has_key(v, key: str) -> Column:
    """True when the key is present, including a JSON null value."""
    return member(v, key).isNotNull()


def is_json_null(v, key: str) -> Column:
    return F.coalesce(F.is_variant_null(member(v, key)), F.lit(False))


def is_string(v, key: str) -> Column:
    return json_type(v, key) == F.lit("STRING")


def is_number(v, key: str) -> Column:
    t = json_type(v, key)
    return t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL")


def string_value(v, key: str) -> Column:
    """The member when it is a JSON string, else null."""
    return F.when(is_string(v, key), F.variant_get(_c(v), _path(key), "string"))


def number_value(v, key: str, dtype: str = "double") -> Column:
    """The member when it is a JSON number (booleans and strings excluded), else null."""
    return F.when(is_number(v, key), F.try_variant_get(_c(v), _path(key), dtype))


def text_value(v, key: str) -> Column:
    """Strings without quotes, other values as JSON text; null when absent or JSON null."""
    m = member(v, key)
    return (F.when(m.isNull() | F.is_variant_null(m), F.lit(None).cast("string"))
            .when(F.schema_of_variant(m) == "STRING", F.variant_get(_c(v), _path(key), "string"))
            .otherwise(F.to_json(m)))


def numeric_text(v, key: str) -> Column:
    """A JSON string member that looks like ``-?digits[.digits]``, cast to double."""
    s = string_value(v, key)
    return F.when(s.rlike(NUMERIC_PATTERN), s.cast("double"))
