"""Column -> Column expressions.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation; none of it round-trips rows through Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A link domain: the text after the first lower-case http:// or https://, one
# optional leading "www.", up to the first '/', '#' or '?'.
URL_SCHEME_PATTERN = r"https?://"
URL_DOMAIN_PATTERN = r"https?://(?:www\.)?([^/#?]*)"

# Post timestamps look like 'Tue Mar 05 10:11:12 +0000 2024'; the weekday is
# skipped and the rest is parsed with this pattern.
POST_TIME_PATTERN = "MMM dd HH:mm:ss Z yyyy"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_domain(c: ColumnOrName) -> Column:
    """Domain of a link, keeping subdomains, ports and case; null without a scheme."""
    c = _col(c)
    return F.when(c.rlike(URL_SCHEME_PATTERN), F.regexp_extract(c, URL_DOMAIN_PATTERN, 1))


def replace_substring(c: ColumnOrName, old: str, new: str) -> Column:
    """Replace every literal occurrence of ``old`` with ``new``."""
    return F.replace(_col(c), F.lit(old), F.lit(new))


def parse_post_time(c: ColumnOrName) -> Column:
    """Instant of a 'Www Mmm dd HH:mm:ss +hhmm yyyy' text; null when it does not parse.

    The leading weekday word is dropped unchecked and the UTC offset applied.
    """
    rest = F.regexp_extract(_col(c), r"^\S+ (.*)$", 1)
    return F.try_to_timestamp(rest, F.lit(POST_TIME_PATTERN))


def from_epoch_millis(c: ColumnOrName) -> Column:
    """Epoch milliseconds as 'yyyy-MM-dd HH:mm:ss' text in the session zone."""
    return F.date_format(F.timestamp_millis(_col(c)), "yyyy-MM-dd HH:mm:ss")


def calendar_parts(ts: ColumnOrName, prefix: str = "") -> dict[str, Column]:
    """Hour, day of month, month, year, ISO week and ISO week-year of a timestamp."""
    ts = _col(ts)
    return {
        f"{prefix}hour": F.hour(ts),
        f"{prefix}day": F.dayofmonth(ts),
        f"{prefix}month": F.month(ts),
        f"{prefix}year": F.year(ts),
        f"{prefix}week": F.weekofyear(ts),
        f"{prefix}week_year": iso_week_year(ts),
    }


def iso_week_year(ts: ColumnOrName) -> Column:
    """ISO-8601 week-based year (2024-12-30 belongs to 2025)."""
    return F.extract(F.lit("YEAROFWEEK"), _col(ts)).cast("int")


def event_date(ts: ColumnOrName) -> Column:
    """Calendar date of a timestamp in the session zone."""
    return F.to_date(_col(ts))


def convert_temperature(scale: ColumnOrName, temp: ColumnOrName) -> Column:
    """Struct (fahrenheit, kelvin): converted for 'Celsius', passed through otherwise."""
    scale, t = _col(scale), _col(temp).cast("double")
    celsius = scale == F.lit("Celsius")
    return F.struct(
        F.when(celsius, t * 9.0 / 5.0 + 32.0).otherwise(t).alias("fahrenheit"),
        F.when(celsius, t + 273.15).otherwise(t).alias("kelvin"),
    )


# Right-closed yardage buckets: <=0, (0,5], (5,10], (10,25], (25,50], >50.
YARDAGE_EDGES = (0, 5, 10, 25, 50)


def bucket_weight(c: ColumnOrName, edges: Sequence[float] = YARDAGE_EDGES) -> Column:
    """Index of the right-closed bucket holding ``c``; null stays null."""
    c = _col(c)
    expr = None
    for i, edge in enumerate(edges):
        expr = F.when(c <= edge, F.lit(i)) if expr is None else expr.when(c <= edge, F.lit(i))
    return expr.when(c.isNotNull(), F.lit(len(edges))).cast("int")


def flag_weight(c: ColumnOrName, match: str = "1", weight: int = 5) -> Column:
    """``weight`` when ``c`` equals ``match`` exactly, else 0 (null included)."""
    c = _col(c)
    return F.when(c == F.lit(match), F.lit(weight)).otherwise(F.lit(0)).cast("int")


def mean_weight(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Mean of two weights as a double."""
    return (_col(a).cast("double") + _col(b).cast("double")) / 2.0


def _encode_part(c: Column) -> Column:
    # Null-safe, length-prefixed encoding: ('ab','c') and ('a','bc') differ,
    # and so do ('a', null) and (null, 'a').
    s = c.cast("string")
    return F.when(s.isNull(), F.lit("N")).otherwise(F.concat(F.lit("S"), F.length(s).cast("string"), F.lit(":"), s))


def composite_key(*columns: ColumnOrName) -> Column:
    """Stable 60-bit id of a tuple of values, with null as its own value."""
    encoded = F.concat_ws("|", *[_encode_part(_col(c)) for c in columns])
    return F.conv(F.substring(F.md5(encoded), 1, 15), 16, 10).cast("bigint")


def row_digest(*columns: ColumnOrName) -> Column:
    """SHA-256 of a tuple of values, with null as its own value."""
    return F.sha2(F.concat_ws("|", *[_encode_part(_col(c)) for c in columns]).cast("binary"), 256)


def conditional_key(
    kind: ColumnOrName,
    common: Sequence[ColumnOrName],
    by_kind: dict[str, Sequence[ColumnOrName]],
) -> Column:
    """Id over ``kind``, ``common`` and the kind's own columns; null for other kinds."""
    kind = _col(kind)
    expr = None
    for value, extra in by_kind.items():
        key = composite_key(kind, *common, *extra)
        expr = F.when(kind == F.lit(value), key) if expr is None else expr.when(kind == F.lit(value), key)
    return expr


#: A dollar sign at the end would also match before a final line break.
NUMBER_PATTERN = r"^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]{1,2})? *\z"


def label_correctness(label: ColumnOrName, prediction: ColumnOrName) -> Column:
    """'Yes' when prediction equals label, otherwise 'No' (null included)."""
    return F.when(_col(label) == _col(prediction), F.lit("Yes")).otherwise(F.lit("No"))


#: A plain decimal number, written so that it also holds in the reference SQL.
DECIMAL_PATTERN = r"^-?[0-9]+([.][0-9]+)?\z"


def decimal_text(c: ColumnOrName) -> Column:
    """Text such as ``12``, ``-3`` or ``4.5`` to double; any other text, ``1e3`` and ``12`` with a line break included, to null."""
    return F.when(_col(c).rlike(DECIMAL_PATTERN), _col(c).try_cast("double"))


def try_number(c: ColumnOrName) -> Column:
    """Text to double; anything that is not a whole or decimal number becomes null.

    A plain cast would also accept texts such as ``NaN``, ``Infinity``, ``12D`` and ``5f``.
    """
    text = _col(c)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
