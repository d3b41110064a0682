"""Labels and label encoding for the three fishing gear classes."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, get, min_by

# Maps source data labels to the English names used in column names.
GEAR_NAMES = {"拖网": "trawl", "围网": "seine", "刺网": "gillnet"}
GEARS = tuple(GEAR_NAMES)
PROBABILITY_COLUMN_BY_GEAR = {gear: f"p_{name}" for gear, name in GEAR_NAMES.items()}
PROBABILITY_COLUMNS = tuple(PROBABILITY_COLUMN_BY_GEAR.values())

_GEAR_LIST = ", ".join(f"'{gear}'" for gear in GEARS)


def known_gear(label: str = "type") -> Column:
    """Return the label if it exactly matches one of `GEARS`, otherwise null."""
    return expr(f"CASE WHEN {label} IN ({_GEAR_LIST}) THEN {label} END")


def encode_gear(label: str = "type") -> Column:
    """Return the label's 1-based index in `GEARS`, or 0 for an unknown label."""
    return expr(f"int(array_position(array({_GEAR_LIST}), {label}))")


def decode_gear(gear_index: Column) -> Column:
    """Return the label for an `encode_gear` index, or null if the index is out of range."""
    return get(expr(f"array({_GEAR_LIST})"), gear_index - 1)


def first_known_gear(label: str = "type", order_by: str = "seq") -> Column:
    """Aggregate: return `known_gear` for the first row of each group.

    The label is integer-encoded because Spark falls back to sort aggregation when the buffer holds a string.
    """
    return decode_gear(min_by(encode_gear(label), expr(order_by)))
