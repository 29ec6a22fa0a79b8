"""Typing untyped values: JSON members inferred from all rows, mixed columns split by type.

``infer_json_columns`` looks at every row (not the first few) to decide a
member's type, so the result does not depend on row order. The per-member type
summary is a tiny aggregate (members x types) that the driver reads to build
the output schema; the rows themselves are typed by a plain projection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from issue_mart.functions.values import to_json_text, value_text

# A full ISO local date-time: what a JSON string must look like to be typed as a timestamp.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"

# A plain numeric literal: optional minus, digits, optional fraction, optional exponent.
NUMERIC_LITERAL = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Inferred kinds and the Spark type a column of that kind gets.
KIND_TYPES = {
    "bigint": "bigint",
    "boolean": "boolean",
    "timestamp": "timestamp_ntz",
    "double": "double",
    "string": "string",
    "json": "string",
}


def variant_kind(v: Column) -> Column:
    """The inferred kind of one JSON value, or NULL for JSON null."""
    ty = F.schema_of_variant(v)
    text = F.try_variant_get(v, "$", "string")
    return (
        F.when(v.isNull() | (ty == F.lit("VOID")), F.lit(None).cast("string"))
        .when(ty.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("bigint"))
        .when(ty == F.lit("BOOLEAN"), F.lit("boolean"))
        .when((ty == F.lit("STRING")) & text.rlike(ISO_DATETIME) & text.try_cast("timestamp_ntz").isNotNull(), F.lit("timestamp"))
        .when(ty == F.lit("STRING"), F.lit("string"))
        .when(ty.startswith("DECIMAL") | ty.isin("DOUBLE", "FLOAT"), F.lit("double"))
        .otherwise(F.lit("json"))
    )


def typed_value(v: Column, kind: str) -> Column:
    text = F.try_variant_get(v, "$", "string")
    if kind == "timestamp":
        return text.try_cast("timestamp_ntz")  # a wall-clock time: no session zone may shift it
    if kind in ("string", "json"):
        return text
    return F.try_variant_get(v, "$", KIND_TYPES[kind])


@dataclass(frozen=True)
class MemberType:
    name: str
    kind: str
    conflicts: bool
    position: float


def member_types(df: DataFrame, members_col: str) -> list[MemberType]:
    """Every member non-NULL in some row with its majority kind (ties go to string).

    ``members_col`` is a ``map<string,variant>`` of parsed JSON objects.
    Members are ordered by their average position inside the objects, then name.
    """
    members = df.select(F.posexplode(F.col(members_col)).alias("pos", "name", "v"))
    kinds = members.select("pos", "name", variant_kind(F.col("v")).alias("kind")).where(F.col("kind").isNotNull())
    summary = kinds.groupBy("name", "kind").agg(F.count(F.lit(1)).alias("n"), F.avg("pos").alias("pos"), F.count(F.lit(1)).alias("w"))
    rows = summary.collect()
    by_name: dict[str, list] = {}
    for r in rows:
        by_name.setdefault(r["name"], []).append(r)
    result = []
    for name, rs in by_name.items():
        top = max(r["n"] for r in rs)
        leaders = [r["kind"] for r in rs if r["n"] == top]
        kind = leaders[0] if len(leaders) == 1 else "string"
        weight = sum(r["w"] for r in rs)
        position = sum(r["pos"] * r["w"] for r in rs) / weight
        result.append(MemberType(name, kind, any(r["kind"] != kind for r in rs), position))
    return sorted(result, key=lambda m: (m.position, m.name))


def infer_json_columns(df: DataFrame, keys: Sequence[str], json_col: str) -> DataFrame:
    """Rows whose ``json_col`` is a JSON object, with one typed column per member.

    A value whose kind differs from its member's kind is NULL there, and its
    JSON text (strings unquoted) goes to the sibling ``<member>__v_text``.
    Members NULL in every row get no column.
    """
    parsed = df.select(*keys, F.from_json(F.col(json_col), "map<string,variant>").alias("__members")).where(
        F.col("__members").isNotNull()
    )
    columns: list[Column] = [F.col(k) for k in keys]
    for member in member_types(parsed, "__members"):
        v = F.col("__members")[member.name]
        kind = variant_kind(v)
        columns.append(F.when(kind == F.lit(member.kind), typed_value(v, member.kind)).cast(KIND_TYPES[member.kind]).alias(member.name))
        if member.conflicts:
            columns.append(
                F.when(kind.isNotNull() & (kind != F.lit(member.kind)), F.try_variant_get(v, "$", "string")).alias(
                    f"{member.name}__v_text"
                )
            )
    return parsed.select(*columns)


def split_variants(df: DataFrame, column: str, primary_type: str = "double", pattern: str = NUMERIC_LITERAL) -> DataFrame:
    """Give a text column a primary type; values that do not fit go to ``<column>__v_text``.

    A value fits when it matches ``pattern`` (by default a plain numeric
    literal); it is then cast to ``primary_type``. Exactly one of the two
    columns is non-NULL unless the value is NULL.
    """
    text = F.col(column)
    fits = text.rlike(pattern)
    others = [c for c in df.columns if c != column]
    return df.select(
        *others,
        F.when(fits, text.try_cast(primary_type)).alias(column),
        F.when(text.isNotNull() & ~fits, text).alias(f"{column}__v_text"),
    )


def changed_types(schema: T.StructType, previous: T.StructType | None) -> dict[str, str]:
    """The former type of every column whose type is no longer the same.

    Whether elements and members may be NULL is not part of the type: tables
    read back from files always allow it, computed ones often do not.
    """
    former = {f.name: f.dataType.simpleString() for f in (previous.fields if previous else [])}
    return {f.name: former[f.name] for f in schema.fields if f.name in former and former[f.name] != f.dataType.simpleString()}


def keep_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """``df`` with the columns of ``types`` in those types, without losing a value.

    A value fits the wanted type only if it reads back to exactly the same text:
    ``'10001'`` fits ``bigint``, ``'007'`` and ``'5.0'`` do not. What does not fit
    goes to the sibling column ``<column>__v_<type>``, named after the values' own
    type (``text`` for strings); the column itself is NULL there. Everything
    fits a text column, so that gets no sibling.
    """
    columns = []
    for f in df.schema.fields:
        value = F.col(f"`{f.name}`")
        if f.name not in types:
            columns.append(value)
            continue
        nested = isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType, T.VariantType))
        text = to_json_text(value) if nested else value_text(value, f.dataType)
        if types[f.name] == "string":
            columns.append(text.alias(f.name))
            continue
        wanted = T._parse_datatype_string(types[f.name])
        cast = text.try_cast(wanted) if isinstance(wanted, T.AtomicType) else F.lit(None).cast(wanted)
        fits = F.coalesce(value_text(cast, wanted) == text, F.lit(False))
        sibling = f"{f.name}__v_{'text' if nested or isinstance(f.dataType, T.StringType) else snake_type(f.dataType)}"
        if sibling in df.columns:
            raise ValueError(f"column {sibling!r} is taken, but values of {f.name!r} that are no {types[f.name]} need it")
        columns += [F.when(fits, cast).alias(f.name), F.when(~fits, text if nested else value).alias(sibling)]
    return df.select(*columns)


def snake_type(data_type: T.DataType) -> str:
    """A type's name as part of a column name: ``decimal(10,2)`` is ``decimal_10_2``."""
    return "_".join("".join(c if c.isalnum() else " " for c in data_type.simpleString()).split())
