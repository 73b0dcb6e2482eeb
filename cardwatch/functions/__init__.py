"""Column expressions shared by the operators: ids, draws, parsing, JSON."""

from cardwatch.functions.draws import hash_draw, pick, uniform_cents
from cardwatch.functions.ids import derived_uuid, is_uuid
from cardwatch.functions.text import iso_timestamp, json_keys, utf8_text

__all__ = [
    "derived_uuid",
    "hash_draw",
    "is_uuid",
    "iso_timestamp",
    "json_keys",
    "pick",
    "uniform_cents",
    "utf8_text",
]
