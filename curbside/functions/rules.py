"""Business rules that define when a request is closed, resolved, geolocated or valid.

Each rule evaluates to null when its input field is null, so those rows match neither the rule nor
its negation in a filter or a count.
"""

import string
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbside.schema import BOROUGHS

_BOROUGH_LIST = ", ".join(f"'{name}'" for name in BOROUGHS)


def request_date() -> Column:
    """Return the UTC date on which the request was created."""
    return F.expr("to_date(created_date) AS request_date")


def is_loadable() -> Column:
    """The record has the two fields without which it cannot be stored."""
    return F.expr("unique_key IS NOT NULL AND created_date IS NOT NULL")


def is_closed() -> Column:
    """Check that the status is exactly ``Closed``; ``closed_date`` is ignored."""
    return F.expr("status = 'Closed'")


def is_open() -> Column:
    """Check for any non-null status other than ``Closed``, since the set of statuses is not fixed."""
    return F.expr("status != 'Closed'")


def is_resolved() -> Column:
    """Check that the request is closed and its ``closed_date`` gives a non-negative duration."""
    return F.expr("status = 'Closed' AND closed_date >= created_date")


def has_valid_borough() -> Column:
    """Check that the borough is one of the five uppercase borough names."""
    return F.expr(f"borough IN ({_BOROUGH_LIST})")


def has_bad_borough() -> Column:
    """Check that the borough is non-null but invalid, which includes the empty string."""
    return F.expr(f"borough NOT IN ({_BOROUGH_LIST})")


def has_valid_zip() -> Column:
    """Check that the ZIP code is exactly five ASCII digits."""
    # mask() replaces each digit with "n" and is several times faster than a regex.
    return F.expr("octet_length(incident_zip) = 5 AND mask(incident_zip) = 'nnnnn'")


def has_location() -> Column:
    """Check that the coordinates are in range and not the (0, 0) placeholder; NaN fails the range check."""
    return F.expr(
        "abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude != 0 OR longitude != 0)"
    )


def status_counts(weight: str = "1") -> list[Column]:
    """Return aggregates for total, closed and open requests, counting each row ``weight`` times.

    A null status counts toward the total only.
    """
    conditions = {
        "total_requests": F.lit(True),
        "closed_requests": is_closed(),
        "open_requests": is_open(),
    }
    return [
        F.zeroifnull(F.sum(F.when(condition, F.expr(weight)))).alias(name)
        for name, condition in conditions.items()
    ]


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only. Unlike ``lower``, this never changes the string length."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def subject() -> Column:
    """Extract the descriptor's subject: the text before the first colon, which precedes the caller's notes."""
    return F.substring_index("descriptor", ":", 1)


def notes() -> Column:
    """Extract the descriptor text after the subject, or an empty string if there is none."""
    return F.substr(F.col("descriptor"), F.length(subject()) + 2)


def extract_words(*columns: str) -> Column:
    """Tokenise the given columns into an array of letter sequences, skipping nulls."""
    return F.regexp_extract_all(F.concat_ws(" ", *columns), F.lit(r"\p{L}+"), 0)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    # Use a placeholder and array_remove, which supports whole-stage codegen; array_compact does not.
    names = [
        F.when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    return F.array_remove(F.array(*names), "")


def differing_fields(left: str, right: str, fields: Iterable[str]) -> Column:
    """Return the sorted names of the fields that differ between two structs, using null-safe equality."""
    return matching_condition_names(
        {
            name: F.expr(f"NOT {left}.{name} <=> {right}.{name}")
            for name in sorted(fields)
        }
    )
