"""Parsers for keys, timestamps and numbers in raw source strings.

Every parser takes a column name, ignores surrounding whitespace and returns null for invalid input. None
of them raises, regardless of ANSI mode. Spark's casts are too permissive here (they accept ``NaN``, ``1d``
or a bare year), so values are always validated against a regex first. Each parser starts with a fast path
for the most common format.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_START = r"^\p{IsWhite_Space}*+"
_END = r"\p{IsWhite_Space}*+\z"

# Capture groups: the mantissa (including the decimal point) and the exponent.
_NUMBER = rf"{_START}[+-]?(\d++\.?\d*+|\.\d++)(?:[eE]([+-]?\d++))?{_END}"
_NOT_ZERO = r"^[^eE]*[1-9]"
_FAST_PATH_KEY = r"^\d{1,18}\z"
_FAST_PATH_COORDINATE = r"^-?\d{1,3}\.\d++\z"

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d{1,9})?)?"
_OFFSET = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
# Capture groups: the local timestamp and its UTC offset. A date without a time cannot have a time zone.
_TIMESTAMP = rf"{_START}({_DATE}(?:{_TIME_OF_DAY}|(?={_END})))(?:Z|({_OFFSET}))?{_END}"
_FAST_PATH_TIMESTAMP = rf"^{_DATE}{_TIME_OF_DAY}\z"


def strip(name: str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` only removes ASCII spaces.

    Trimming by a character set is slow, so it is skipped for strings that start and end with visible ASCII.
    """
    is_trimmed = f"{name} BETWEEN '!' AND '~' AND substr(binary({name}), -1) BETWEEN binary('!') AND binary('~')"
    return F.expr(f"IF({is_trimmed}, {name}, btrim({name}, '{WHITE_SPACE}'))")


def parse_number(name: str) -> Column:
    """Parse a decimal string, with optional sign, fraction and exponent, as a finite double."""
    text = F.col(name)
    value = F.btrim(text, F.lit(WHITE_SPACE)).try_cast("double")
    is_finite = F.abs(value) < float("inf")
    return F.when(text.rlike(_FAST_PATH_COORDINATE), text.cast("double")).when(
        text.rlike(_NUMBER) & is_finite, value
    )


def parse_key(name: str) -> Column:
    """Parse a numeric string whose exact value is a 64-bit integer: ``007``, ``7.0`` and ``0.7e1`` are all 7.

    The integer check inspects the digits directly, because a cast would round ``7.5`` and a
    double would make adjacent keys above 2^53 collide.
    """
    text = F.col(name)
    stripped = F.btrim(text, F.lit(WHITE_SPACE))
    mantissa = F.regexp_extract(text, _NUMBER, 1)
    exponent = F.concat(F.regexp_extract(text, _NUMBER, 2), F.lit(".0")).cast("double")
    significant_digits = F.rtrim(F.replace(mantissa, F.lit(".")), F.lit("0"))
    decimal_places = F.length(significant_digits) - F.length(
        F.substring_index(mantissa, ".", 1)
    )
    return (
        F.when(text.rlike(_FAST_PATH_KEY), text.cast("bigint"))
        .when(~text.rlike(_NUMBER), None)
        .when(~text.rlike(_NOT_ZERO), 0)
        .when(
            decimal_places <= exponent,
            stripped.try_cast("decimal(38, 0)").try_cast("bigint"),
        )
    )


def parse_time(name: str) -> Column:
    """Parse an ISO 8601 date or timestamp as ``TIMESTAMP_NTZ`` in UTC; values without a time zone are assumed UTC.

    The offset is subtracted explicitly because a cast to ``TIMESTAMP_NTZ`` silently ignores it. The result is
    null if applying the offset moves the timestamp outside the years 1 to 9999.
    """
    text = F.col(name)
    local_time = F.regexp_extract(text, _TIMESTAMP, 1).try_cast("timestamp_ntz")
    offset = F.lpad(
        F.regexp_extract(text, _TIMESTAMP, 2), len("+00:00"), "+00:00"
    ).cast("interval hour to minute")
    is_valid = text.rlike(_TIMESTAMP) & F.year(local_time - offset).between(1, 9999)
    return F.when(
        text.rlike(_FAST_PATH_TIMESTAMP), text.try_cast("timestamp_ntz")
    ).when(is_valid, local_time - offset)
