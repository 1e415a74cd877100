"""Parsing of the dirty text columns of the order and courier feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between topping ids in the exclusions, extras and recipe texts.
LIST_SEPARATOR = ", "

# Texts that mean "no value" in the courier feed, besides SQL NULL.
ABSENT_TEXTS = ("", "null")

# Unit words stripped before a number is parsed, any letter case, longest first.
DISTANCE_UNIT_PATTERN = r"(?i)km"
DURATION_UNIT_PATTERN = r"(?i)(minutes|minute|mins|min)"

# A plain decimal number: starts with a digit, at most one '.', trailing white space allowed.
_DECIMAL_NUMBER = r"^([0-9]+(\.[0-9]*)?)\s*$"
# The only accepted pickup time layout.
_PICKUP_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def list_piece(text: Column, n: int) -> Column:
    """The n-th (1-based) piece of a ', '-separated list; '' past the end, NULL for NULL."""
    return F.split_part(text, F.lit(LIST_SEPARATOR), F.lit(n))


# Slot n of a ', '-separated list as a whole integer: skip n - 1 pieces (each the
# longest run without ', ', then the separator), then digits, optional trailing
# white space, and the end of the piece (the next ', ' or the end of the text).
_SLOT_PATTERNS = {
    1: r"(?s)^([0-9]+)\s*+(?:, |$)",
    2: r"(?s)^(?:(?!, ).)*+, ([0-9]+)\s*+(?:, |$)",
}


def modifier_slot(text: Column, n: int) -> Column:
    """Topping id in slot n (1 or 2) of an exclusions or extras text, as an int or NULL."""
    digits = F.regexp_extract(text, _SLOT_PATTERNS[n], 1)
    return F.when(digits != "", digits.try_cast("int"))


def _plain_decimal(text: Column) -> Column:
    number = F.regexp_extract(text, _DECIMAL_NUMBER, 1)
    return F.when(number != "", number.try_cast("double"))


def distance_km(raw: Column) -> Column:
    """Kilometres from texts such as '12.4km', '12.4 km', '12KM' or '12.4'; NULL otherwise."""
    return _plain_decimal(F.regexp_replace(raw, DISTANCE_UNIT_PATTERN, ""))


def duration_min(raw: Column) -> Column:
    """Minutes from texts such as '30 minutes', '30mins', '30 Min' or '30'; NULL otherwise."""
    return _plain_decimal(F.regexp_replace(raw, DURATION_UNIT_PATTERN, ""))


def cancellation_reason(raw: Column) -> Column:
    """The cancellation text, or NULL for NULL, '' and exactly 'null' (case-sensitive)."""
    return F.when(~raw.isin(*ABSENT_TEXTS), raw)


def pickup_timestamp(raw: Column) -> Column:
    """The local timestamp written as yyyy-MM-dd HH:mm:ss; any other text gives NULL."""
    return F.when(raw.rlike(_PICKUP_LAYOUT), raw.try_cast("timestamp_ntz"))


def is_present(raw: Column) -> Column:
    """True when a raw text carries a value (not NULL, '' or 'null')."""
    return raw.isNotNull() & ~raw.isin(*ABSENT_TEXTS)


def topping_ids(text: Column) -> Column:
    """Array of bigint topping ids of a recipe text; unparsable pieces are dropped."""
    pieces = F.split(text, LIST_SEPARATOR)
    return F.filter(F.transform(pieces, lambda p: p.try_cast("bigint")), lambda x: x.isNotNull())
