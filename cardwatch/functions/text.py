"""Text helpers: UTF-8 decoding, JSON key listing, ISO-8601 timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, T or space, time with seconds, optional fraction, optional zone.
ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?\z"
)
_HAS_ZONE_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)\z"
_TIME_PART = r"[T ]\d{2}:\d{2}:\d{2}(\.\d+)?"

# Bare NaN / Infinity tokens that a lenient JSON writer emits as numbers.
_NON_NUMERIC_TOKEN = r"(:\s*)-?(NaN|Infinity)(\s*[,}\]])"


def utf8_text(value: Column) -> Column:
    """Bytes decoded as UTF-8; null when null, empty or not valid UTF-8."""
    text = F.try_validate_utf8(value.cast("string"))
    return F.when(F.length(text) > 0, text)


def json_keys(text: Column) -> Column:
    """Top-level keys of a JSON object, or null when the text is not one.

    Number tokens NaN and Infinity are accepted as values, as the message
    writers produce them; they are neutralised only for listing keys.
    """
    lenient = text.contains("NaN") | text.contains("Infinity")
    cleaned = F.when(lenient, F.regexp_replace(text, _NON_NUMERIC_TOKEN, "$1null$3")).otherwise(text)
    return F.json_object_keys(cleaned)


def iso_timestamp(text: Column) -> Column:
    """ISO-8601 text to a UTC instant; null when it is not ISO-8601.

    A T or space separates date and time, the fraction is optional, and a
    missing offset means UTC whatever the session time zone is.
    """
    valid = text.rlike(ISO_TIMESTAMP_PATTERN)
    time_and_zone = F.regexp_extract(text, _TIME_PART + r"(.*)$", 2)
    zoned = F.when(F.length(time_and_zone) > 0, text).otherwise(F.concat(text, F.lit("Z")))
    parsed = F.try_to_timestamp(F.regexp_replace(zoned, " ", "T"))
    return F.when(valid, parsed)


def two_places(number: Column) -> Column:
    """A number, or the text of one, rounded once to 2 places, halves away from zero; null from 10^14 on.

    Only the third place decides, so further digits of a text are cut off, which no cast may round first.
    """
    cut = F.regexp_replace(number.cast("string"), r"^([+-]?[0-9]*\.[0-9]{3})[0-9]+$", "$1")
    return F.round(cut.try_cast("decimal(38,24)"), 2)
