"""Column expressions for parsing and tidying raw text fields.

All of these are built-in Spark expressions, so they never round-trip through Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclens.config import NULL_TOKENS, TOMBSTONES

# Unicode-aware whitespace class ((?U) makes \s match no-break and other spaces).
_WS = r"(?U)\s"
_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def unicode_trim(c: str | Column) -> Column:
    """Trim every kind of Unicode whitespace from both ends."""
    return F.regexp_replace(col(c), rf"^{_WS}+|{_WS}+$", "")


def safe_string(c: str | Column, null_tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Trimmed text, with missing-value tokens (any case) turned into null."""
    return with_value(unicode_trim(c), lambda t: F.when(~F.lower(t).isin(*null_tokens), t))


def normalize_whitespace(c: str | Column) -> Column:
    """Collapse whitespace runs to one space and trim; null tokens become null."""
    return safe_string(F.regexp_replace(col(c), rf"{_WS}+", " "))


def is_number_text(c: str | Column) -> Column:
    """True when the text is a plain decimal number (sign, digits, fraction, exponent)."""
    return col(c).rlike(_NUMBER)


def _number(text: Column) -> Column:
    """The number that the text is, as a double, else null."""
    return with_value(text, lambda t: F.when(is_number_text(t), t.try_cast("double")))


def whole_number(c: str | Column) -> Column:
    """``25.0`` -> 25, ``25.5``/``2F``/``NaN``/junk -> null, as bigint."""
    return with_value(_number(safe_string(c)), lambda d: F.when(d == F.floor(d), d.try_cast("bigint")))


def whole_number_raw(c: str | Column) -> Column:
    """Whole number of untrimmed text: the number if whole, else null."""
    d = F.when(is_number_text(c), col(c).try_cast("double"))
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def zero_pad(c: str | Column, width: int = 4) -> Column:
    """Left-pad with zeros to ``width`` characters, never truncating."""
    return with_value(safe_string(c), lambda t: F.lpad(t, F.greatest(F.length(t), F.lit(width)), F.lit("0")))


def tristate_flag(c: str | Column) -> Column:
    """1 for true, 0 for false (ignoring case, not trimming), else -1."""
    v = F.lower(col(c))
    return F.when(v == "true", 1).when(v == "false", 0).otherwise(-1).cast("int")


def parse_coordinate(c: str | Column) -> Column:
    """Decimal text to a double rounded half-even to 6 places; NaN and junk are null."""
    return F.rint(_number(safe_string(c)) * F.lit(1e6)) / F.lit(1e6)


def round_half_even(c: str | Column, places: int) -> Column:
    """Round half-to-even by scaling, the way the original numbers were rounded."""
    scale = F.lit(10.0 ** places)
    return F.rint(col(c) * scale) / scale


def parse_local_datetime(c: str | Column, formats: Iterable[str]) -> Column:
    """Parse naive local time text with the first matching format; null on failure.

    The session must be in UTC (see ``session.use_utc``) so no daylight-saving shift
    is applied before the value becomes a ``timestamp_ntz``.
    """
    parsed = with_value(safe_string(c), lambda t: F.coalesce(*[F.try_to_timestamp(t, F.lit(f)) for f in formats]))
    return parsed.cast("timestamp_ntz")


def calendar_parts(ts: str | Column) -> dict[str, Column]:
    """Year, month, day, hour and English weekday name of a timestamp."""
    t = col(ts)
    return {
        "year": F.year(t).cast("int"),
        "month": F.month(t).cast("int"),
        "day": F.dayofmonth(t).cast("int"),
        "hour": F.hour(t).cast("int"),
        "day_of_week": F.date_format(t, "EEEE"),
    }


def epoch_seconds(c: str | Column) -> Column:
    """Whole epoch seconds from number text (fraction dropped), null when not a number
    or outside years 1 to 9999."""
    d = F.when(is_number_text(col(c)), col(c).try_cast("double"))
    # -62135596800 is 0001-01-01T00:00:00Z and 253402300799 is 9999-12-31T23:59:59Z
    ok = (d >= F.lit(-62135596800.0)) & (d < F.lit(253402300800.0))
    return F.when(ok, d).cast("bigint")


def utc_parts(epoch: str | Column) -> dict[str, Column]:
    """UTC calendar parts of whole epoch seconds, independent of the session zone."""
    e = col(epoch)
    day = F.date_add(F.to_date(F.lit("1970-01-01")), F.floor(e / 86400).cast("int"))
    return {
        "year": F.year(day).cast("int"),
        "month": F.month(day).cast("int"),
        "day": F.dayofmonth(day).cast("int"),
        "hour": F.floor(F.pmod(e, F.lit(86400)) / 3600).cast("int"),
        "day_of_week": F.date_format(day, "EEEE"),
    }


def recode(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Upper-case and trim, then map through ``mapping``; anything unlisted is null."""
    key = F.upper(unicode_trim(F.coalesce(col(c), F.lit(""))))
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(m, key)


def normalize_label(c: str | Column) -> Column:
    """Offense label for the taxonomy lookup: null as empty, upper-cased, trimmed."""
    return F.upper(unicode_trim(F.coalesce(col(c), F.lit(""))))


def is_tombstone(c: str | Column) -> Column:
    return col(c).isin(*TOMBSTONES)


def compose_text(title: str | Column, body: str | Column, selftext: str | Column) -> Column:
    """Title, a space, then the body unless empty or a tombstone, else the selftext."""
    b = F.coalesce(col(body), F.lit(""))
    use_body = (b != "") & ~is_tombstone(b)
    rest = F.when(use_body, b).otherwise(F.coalesce(col(selftext), F.lit("")))
    return unicode_trim(F.concat(F.coalesce(col(title), F.lit("")), F.lit(" "), rest))


def record_type(title: str | Column, body: str | Column) -> Column:
    """``comment`` for a body without a title, otherwise ``post``."""
    t = F.coalesce(col(title), F.lit(""))
    b = F.coalesce(col(body), F.lit(""))
    return F.when((b != "") & (t == ""), "comment").otherwise("post")


def engagement_weight(score: str | Column, comments: str | Column) -> Column:
    """ln(max(score,0) + max(comments,0) + 1); empty is 0, any non-number gives 0."""
    def part(c: Column) -> tuple[Column, Column]:
        v = F.coalesce(col(c), F.lit(""))
        ok = (v == "") | is_number_text(v)
        num = F.when(v == "", F.lit(0.0)).otherwise(v.try_cast("double"))
        return ok, F.greatest(num, F.lit(0.0))

    ok_s, s = part(col(score))
    ok_c, n = part(col(comments))
    return F.when(ok_s & ok_c, F.log(s + n + F.lit(1.0))).otherwise(F.lit(0.0))


def sentiment_label(compound: str | Column) -> Column:
    c = col(compound)
    return F.when(c >= 0.05, "positive").when(c <= -0.05, "negative").otherwise("neutral")


def year_month(year: str | Column, month: str | Column) -> Column:
    return F.format_string("%d-%02d", col(year), col(month))


def perception_ratio(mentions: str | Column, incidents: str | Column) -> Column:
    return round_half_even(col(mentions) / (col(incidents) + F.lit(1)), 4)


def share(part: str | Column, total: str | Column, places: int = 4) -> Column:
    return round_half_even(F.try_divide(col(part).cast("double"), col(total)), places)


def clean_topic_text(c: str | Column) -> Column:
    """Lower-case; drop links; keep only a-z and whitespace; drop 1-2 letter words;
    collapse whitespace and trim."""
    t = F.lower(F.coalesce(col(c), F.lit("")))
    t = F.regexp_replace(t, r"(?U)http\S+", "")
    t = F.regexp_replace(t, r"(?U)[^a-z\s]", " ")
    t = F.regexp_replace(t, r"\b[a-z]{1,2}\b", "")
    return F.trim(F.regexp_replace(t, r"(?U)\s+", " "))
