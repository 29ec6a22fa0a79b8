"""Column functions that render stored values as text or JSON.

Everything here returns a ``Column`` and runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Java's own text of a double is the shortest one only from Java 19 on. Spark
# ships the Jackson library, whose writer is exact on every Java version.
SHORTEST_DOUBLE = "com.fasterxml.jackson.core.io.schubfach.DoubleToDecimal"


def _positional(text: Column) -> Column:
    """``[-]ddd.ddd[E[-]XX]`` as positional text for exponents in [-4, 15), else as ``d.ddde±XX``.

    Intermediate values are bound once through single-element higher-order
    functions, so the expression stays small however often they are used.
    """

    def split(t: Column) -> Column:
        number = F.ltrim(F.substring_index(t, "E", 1), F.lit("-"))
        whole = F.substring_index(number, ".", 1)
        return F.struct(
            t.startswith("-").alias("negative"),
            F.concat(whole, F.substring_index(number, ".", -1)).alias("all"),
            (F.length(whole) - 1 + F.when(t.contains("E"), F.substring_index(t, "E", -1).cast("int")).otherwise(0)).alias("first"),
        )

    def trim(t: Column) -> Column:
        significant = F.ltrim(t["all"], F.lit("0"))
        digits = F.rtrim(significant, F.lit("0"))
        return F.struct(
            t["negative"].alias("negative"),
            F.when(digits == "", "0").otherwise(digits).alias("digits"),
            F.when(digits == "", 0).otherwise(t["first"] - F.length(t["all"]) + F.length(significant)).alias("exponent"),
        )

    def render(t: Column) -> Column:
        digits, exponent = t["digits"], t["exponent"]
        n, one = F.length(digits), F.lit(1)
        scientific = F.concat(
            F.substring(digits, one, one),
            F.when(n > 1, F.concat(F.lit("."), F.substring(digits, F.lit(2), n))).otherwise(""),
            F.when(exponent >= 0, "e+").otherwise("e-"),
            F.when(F.abs(exponent) < 10, "0").otherwise(""),
            F.abs(exponent).cast("string"),
        )
        whole = F.when(n <= exponent + 1, F.concat(digits, F.repeat(F.lit("0"), exponent + 1 - n))).otherwise(
            F.concat(F.substring(digits, one, exponent + 1), F.lit("."), F.substring(digits, exponent + 2, n))
        )
        fraction = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
        body = F.when((exponent < -4) | (exponent >= 15), scientific).when(exponent >= 0, whole).otherwise(fraction)
        return F.concat(F.when(t["negative"], "-").otherwise(""), body)

    return F.transform(F.transform(F.transform(F.array(text), split), trim), render)[0]


def double_text(col: Column | str) -> Column:
    """Shortest text that reads back to the same double (NULL stays NULL).

    Positional form, without a trailing ``.0``, while the decimal exponent is in
    [-4, 15); otherwise ``d.ddde±XX`` with at least two exponent digits.
    ``-0.0`` keeps its sign.
    """
    c = F.col(col) if isinstance(col, str) else col
    # The two smallest doubles would get a second digit that they do not need.
    text = F.when((c != 0) & (F.abs(c) < 1.5e-323), F.replace(F.format_string("%.0e", c), F.lit("e"), F.lit(".0E"))).otherwise(F.reflect(F.lit(SHORTEST_DOUBLE), F.lit("toString"), c))
    return F.when(F.isnan(c) | (F.abs(c) == float("inf")), c.cast("string")).when(c.isNotNull(), _positional(text))


def timestamp_text(col: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS[.fraction]``, fraction without trailing zeros.

    Spark's cast of a ``timestamp_ntz`` already has exactly this form.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def value_text(col: Column | str, data_type: T.DataType) -> Column:
    """Render one typed value slot as text, dispatching on its Spark type.

    Doubles use the shortest round-tripping form; decimals keep their scale;
    wall-clock timestamps render without a zone; zoned timestamps render in
    UTC with a ``+00`` suffix; strings pass unchanged.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return double_text(c.cast("double"))
    if isinstance(data_type, T.TimestampNTZType):
        return timestamp_text(c)
    if isinstance(data_type, T.TimestampType):
        utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), c.cast("timestamp_ntz"))
        return F.concat(utc.cast("string"), F.lit("+00"))
    return c.cast("string")


def first_filled_text(slots: list[tuple[str, T.DataType]]) -> Column:
    """First non-NULL of several typed slots, each rendered as text.

    Each slot is rendered before the ``coalesce`` so that mixed types never
    meet in one expression; an empty string counts as filled.
    """
    return F.coalesce(*[value_text(name, dtype) for name, dtype in slots])


def json_timestamp_text(col: Column | str) -> Column:
    """``YYYY-MM-DDTHH:MM:SS[.fraction]``: a wall-clock timestamp as JSON text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c.cast("string"), " ", "T")


# Timestamps keep their microseconds.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def to_json_text(col: Column) -> Column:
    """Serialise a struct or array column as JSON text, keeping NULL members."""
    return F.to_json(col, JSON_OPTIONS)
