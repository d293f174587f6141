"""Scalar column expressions.  All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from pyspark.sql import Column, functions as F

# Text format of forecast times as sent by the weather feed.
TM_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$"
# Decimal numbers only: a plain cast also takes NaN, Infinity, 10d and 0x1p3.
DECIMAL_PATTERN = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def pad_code(code) -> Column:
    """Visitor feed code (5 digits) padded to the 10-character stored code."""
    return F.concat(_c(code), F.lit("00000"))


def district_code(code) -> Column:
    """The 5-character district code of a stored (padded) visitor code."""
    return F.substring(_c(code).cast("string"), 1, 5)


def district_key(city, district) -> Column:
    """Province + district name with no separator; NULL if either is NULL."""
    return F.concat(_c(city), _c(district))


def fact_key(day, hour, spot) -> Column:
    """Row key of the fact: day, hour and spot concatenated."""
    return F.concat(day_key(day), _c(hour).cast("string"), _c(spot))


def day_key(ts) -> Column:
    """A date or timestamp formatted as ``yyyyMMdd`` text."""
    return F.date_format(_c(ts), "yyyyMMdd")


def parse_day(text, fmt: str = "yyyyMMdd") -> Column:
    """Text to date; NULL when the text is not a real calendar date."""
    return F.try_to_date(_c(text), fmt)


def parse_tm(text) -> Column:
    """Forecast time text to a wall-clock timestamp (no time zone)."""
    t = _c(text)
    return F.when(t.rlike(TM_PATTERN), t.try_cast("timestamp_ntz"))


def base_time(run_date) -> Column:
    """Forecast base time of a run: the previous day at 12h, ``yyyyMMdd12``."""
    return F.concat(F.date_format(F.date_sub(_c(run_date), 1), "yyyyMMdd"),
                    F.lit("12"))


def hour_of_day(tm) -> Column:
    return F.hour(_c(tm)).cast("int")


def season(day) -> Column:
    """Meteorological season of a date; anything else (NULL too) is WINTER."""
    m = F.month(_c(day))
    return (F.when(m.isin(3, 4, 5), F.lit("SPRING"))
            .when(m.isin(6, 7, 8), F.lit("SUMMER"))
            .when(m.isin(9, 10, 11), F.lit("FALL"))
            .otherwise(F.lit("WINTER")))


def month_start(day) -> Column:
    return F.trunc(_c(day), "month")


def blank_to_null(text) -> Column:
    t = _c(text)
    return F.when(t == "", F.lit(None)).otherwise(t)


def to_double(text) -> Column:
    """Text measure to double; NULL, blank or non-decimal text gives NULL."""
    t = _c(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def to_int(text) -> Column:
    return blank_to_null(text).try_cast("int")


def visitor_count(text) -> Column:
    """Decimal text truncated toward zero, kept as a double."""
    return F.when(to_double(text).isNull(), F.lit(None)).otherwise(
        F.when(to_double(text) < 0, F.ceil(to_double(text)))
        .otherwise(F.floor(to_double(text))).cast("double"))


# Floating-point sums can land a hair below an exact half (4.2 + 4.8 gives
# 8.999...); a nudge far below the data's precision restores the half before
# rounding it away from zero.
HALF_NUDGE = 1e-9


def round_whole(x) -> Column:
    """Round to a whole number, halves away from zero."""
    v = _c(x)
    return F.round(v + F.signum(v) * F.lit(HALF_NUDGE), 0).cast("double")


def whole_json(text) -> Column:
    """The text if it is one valid JSON value, else NULL.

    Spark's JSON functions stop at the end of the value and ignore what
    follows.  So the text is read as the first entry of a list, after which
    exactly one known entry must come.
    """
    t = _c(text)
    entries = F.from_json(F.concat(F.lit("["), t, F.lit(',"end"]')), "array<string>",
                          {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.when(F.slice(entries, 2, 2) == F.array(F.lit("end")), t)


def payload_items(body, item_schema) -> Column:
    """``response.body.items.item`` of a JSON payload as an array of
    structs; NULL when the body is not JSON or ``items`` is not an object."""
    items = F.get_json_object(_c(body), "$.response.body.items")
    return F.from_json(items, f"STRUCT<item: ARRAY<{item_schema}>>")["item"]


def last_item(items) -> Column:
    """Last element of an array by position; NULL for an empty array."""
    return F.try_element_at(_c(items), F.lit(-1))
