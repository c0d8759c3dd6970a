"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 date-time: date, 'T' (or a space), time with optional fraction,
# optional 'Z' or numeric offset.
ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?\z"
)
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
# A UUID in its 8-4-4-4-12 hexadecimal text form, either case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

TWO_POW_32 = 4294967296.0


def col_or(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(c: Column | str) -> Column:
    """Binary as UTF-8 text (null stays null)."""
    return col_or(c).cast("string")


def parse_iso_timestamp(c: Column | str) -> Column:
    """ISO-8601 text to TIMESTAMP; no zone means UTC, an offset is converted.

    Anything that is not ISO-8601 date-time text, or names an impossible
    instant, gives null. Zone-less text is read in the session time zone, which
    the jobs pin to UTC.
    """
    c = col_or(c)
    return F.when(c.rlike(ISO_TIMESTAMP_PATTERN), F.try_to_timestamp(c))


def parse_iso_date(c: Column | str) -> Column:
    """YYYY-MM-DD text to DATE; an impossible date or other text gives null."""
    c = col_or(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def is_uuid(c: Column | str) -> Column:
    """True when the text is an 8-4-4-4-12 hexadecimal UUID (either case)."""
    return F.coalesce(col_or(c).rlike(UUID_PATTERN), F.lit(False))


def md5_uuid(text: Column) -> Column:
    """Lower-case MD5 hex of the UTF-8 text, grouped 8-4-4-4-12 with hyphens."""
    h = F.md5(text)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def uniform_draw(seed: int, attribute: str, row_id: Column | str) -> Column:
    """A reproducible uniform number in [0, 1) for one row and attribute.

    u = (first 8 hex digits of md5('seed:attribute:row_id')) / 2^32. It depends
    only on the seed, the attribute name and the row id, never on how the data
    is partitioned, so every run and every cluster size draws the same values.
    """
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(attribute), col_or(row_id).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as DOUBLE; null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def money_average(total: Column, count: Column) -> Column:
    """total / count rounded half up to cents, in exact decimal arithmetic.

    Spark divides decimals exactly to at least 20 places before ``round``, so
    rounding once to 2 places is exact for any realistic count.
    """
    return F.round(F.try_divide(total, count.cast("decimal(20,0)")), 2).cast("decimal(10,2)")


def money_sum(c: Column | str) -> Column:
    """Sum of a decimal(10,2) amount as decimal(20,2); nulls skipped."""
    return F.sum(col_or(c)).cast("decimal(20,2)")
