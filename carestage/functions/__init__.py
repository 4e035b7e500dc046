"""Column expressions shared by batch and streaming jobs."""

from carestage.functions.cleaning import (
    blank_to_null,
    category,
    decode_flag,
    flag_equals,
    flag_present,
    hash_key,
    is_blank_ascii,
    is_json_object,
    number_as_provider_id,
    pad_provider_id,
    parse_double,
    parse_integer,
    repeatable_uuid,
    trim_spaces,
)

__all__ = [
    "blank_to_null",
    "category",
    "decode_flag",
    "flag_equals",
    "flag_present",
    "hash_key",
    "is_blank_ascii",
    "is_json_object",
    "number_as_provider_id",
    "pad_provider_id",
    "parse_double",
    "parse_integer",
    "repeatable_uuid",
    "trim_spaces",
]
