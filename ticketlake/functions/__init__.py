"""Column expressions shared by every operator."""

from ticketlake.functions.text import (
    WS_CLASS,
    blank,
    collapse_ws,
    key_text,
    letter_tokens,
    nullif_blank,
    word_count,
)
from ticketlake.functions.timefmt import (
    hours_between,
    minutes_between,
    parse_created_text,
    round_half_up,
)

__all__ = [
    "WS_CLASS",
    "blank",
    "collapse_ws",
    "hours_between",
    "key_text",
    "letter_tokens",
    "minutes_between",
    "nullif_blank",
    "parse_created_text",
    "round_half_up",
    "word_count",
]
