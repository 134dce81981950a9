"""Repair source values that arrive in formats the parsers do not support."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.parsing import strip
from curbside.schema import KEY, TIME_FIELDS

# Maps each field to a regex that matches its entire trimmed value and a replacement in a parseable format.
RepairRules = Mapping[str, tuple[str, str]]

# Handles keys like SR-123 and UTC timestamps like 04/22/2024 10:30.
DEFAULT_REPAIR_RULES: RepairRules = {
    KEY: (r"^SR-(\d+)\z", "$1"),
    **dict.fromkeys(
        TIME_FIELDS, (r"^(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)\z", "$3-$1-$2 $4")
    ),
}


def repair_records(
    records: DataFrame, rules: RepairRules = DEFAULT_REPAIR_RULES
) -> DataFrame:
    """Rewrite string fields that match a repair rule. Validating the results is left to the parsers."""
    return records.withColumns(
        {name: F.regexp_replace(strip(name), *rule) for name, rule in rules.items()}
    )
