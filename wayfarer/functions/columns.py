"""Column expressions: parsing, timestamps, text cleanup and small arithmetic.

Every function maps ``Column`` to ``Column`` with built-in Spark expressions,
so the work stays inside whole-stage code generation. Parsers use the
``try_*`` forms: with ANSI mode on, malformed input becomes NULL instead of
failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of the service-date text in the vehicle feed, such as 15FEB2023:00:00:00.
SERVICE_DATE_FORMAT = "ddMMMyyyy:HH:mm:ss"
ISO_DATE_FORMAT = "yyyy-MM-dd"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def service_timestamp(date_text: str | Column, seconds: str | Column) -> Column:
    """Service-date midnight plus a number of seconds, as ``TIMESTAMP_NTZ``.

    ``date_text`` looks like ``15FEB2023:00:00:00`` (English month
    abbreviation). Seconds of 86,400 or more roll into the following days;
    there is no zone or daylight-saving shift. NULL when the text does not
    parse (including impossible dates such as ``31FEB2024``).
    """
    text = col_(date_text)
    day = F.try_to_date(text, SERVICE_DATE_FORMAT)
    clock = (F.substring(text, 11, 2).try_cast("bigint") * 3600
             + F.substring(text, 14, 2).try_cast("bigint") * 60
             + F.substring(text, 17, 2).try_cast("bigint"))
    midnight = day.cast("timestamp_ntz")
    return F.when(day.isNotNull(),
                  F.timestamp_add("SECOND", clock + col_(seconds), midnight))


def parse_iso_date(text: str | Column) -> Column:
    """``yyyy-MM-dd`` text to DATE; NULL when it is not a real date."""
    return F.try_to_date(col_(text), ISO_DATE_FORMAT)


def duration_minutes(text: str | Column) -> Column:
    """``m:ss`` or ``h:mm:ss`` to fractional minutes; anything else is NULL."""
    t = F.trim(col_(text))
    parts = F.split(t, ":")
    n = F.size(parts)
    nums = [F.get(parts, i).try_cast("double") for i in range(3)]
    well_formed = t.rlike(r"^\d+:\d{2}(:\d{2})?$")
    return (F.when(well_formed & (n == 2), nums[0] + nums[1] / 60.0)
             .when(well_formed & (n == 3), nums[0] * 60.0 + nums[1] + nums[2] / 60.0))


def parse_money(text: str | Column) -> Column:
    """``$85,000`` to 85000.0; NULL when the rest is not a number."""
    return F.regexp_replace(col_(text), r"[$,]", "").try_cast("double")


def parse_percent(text: str | Column) -> Column:
    """``12.5%`` to 0.125; NULL when the rest is not a number."""
    return F.regexp_replace(F.trim(col_(text)), r"%$", "").try_cast("double") / 100.0


def rstrip_space(text: str | Column) -> Column:
    """Remove trailing white space (spaces, tabs and line breaks)."""
    return F.regexp_replace(col_(text), r"\s+$", "")


def has_text(text: str | Column) -> Column:
    """True when the value holds at least one non-white-space character."""
    return F.coalesce(col_(text).rlike(r"(?U)\S"), F.lit(False))


def extract_pattern(text: str | Column, pattern: str, group: int = 1,
                    default: Column | None = None) -> Column:
    """First regex match group, or ``default`` (NULL) when nothing matches."""
    found = F.nullif(F.regexp_extract(col_(text), pattern, group), F.lit(""))
    return found if default is None else F.coalesce(found, default)


def concat_key(columns: Sequence[str | Column], sep: str = "") -> Column:
    """Concatenate key parts; NULL if any part is NULL (unlike ``concat_ws``)."""
    parts: list[Column] = []
    for i, c in enumerate(columns):
        if i and sep:
            parts.append(F.lit(sep))
        parts.append(col_(c))
    return F.concat(*parts)


def age_years(birth: str | Column, as_of: str | Column) -> Column:
    """Completed years between two dates: the year difference, less one when
    the birthday (month, day) falls after ``as_of``'s."""
    b, a = col_(birth), col_(as_of)
    before_birthday = (F.month(a) < F.month(b)) | ((F.month(a) == F.month(b)) & (F.dayofmonth(a) < F.dayofmonth(b)))
    return (F.year(a) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def decode(column: str | Column, mapping: Mapping[str, str]) -> Column:
    """Exact-match code lookup; values outside ``mapping`` give NULL."""
    pairs: list[Column] = []
    for k, v in mapping.items():
        pairs.extend([F.lit(k), F.lit(v)])
    return F.try_element_at(F.create_map(*pairs), col_(column))


def strict_int(text: str | Column) -> Column:
    """Text holding an optionally signed integer (surrounding spaces allowed)
    as BIGINT; NULL otherwise."""
    t = F.trim(col_(text))
    return F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast("bigint"))


def clean_text(text: str | Column, drop_last: bool = False, strip: str | None = None,
               remove: str | None = None, tags: bool = False) -> Column:
    """Text cleanup steps in a fixed order: drop the last character, remove
    tags, remove the characters in ``remove``, then trim the characters in
    ``strip`` (white space when ``strip`` is an empty string)."""
    out = col_(text)
    if drop_last:
        out = F.substring(out, F.lit(1), F.length(out) - 1)
    if tags:
        out = F.regexp_replace(out, r"(?s)<[^>]*>", "")
    if remove:
        out = F.translate(out, remove, "")
    if strip is not None:
        out = F.trim(out) if strip == "" else F.btrim(out, F.lit(strip))
    return out


def split_to_columns(text: str | Column, sep: str, names: Sequence[str]) -> list[Column]:
    """Split text at the pattern ``sep`` into named columns. Short rows give
    NULLs; the last column keeps any further separators."""
    parts = F.split(col_(text), sep, len(names))
    return [F.get(parts, i).alias(n) for i, n in enumerate(names)]
