"""The chat template: `<|im_start|>role`, a newline, the text, `<|im_end|>` and a newline.

Roles and texts are escaped so that content cannot inject a turn delimiter, and so that formatting
and parsing a conversation is a lossless round trip.
"""

from __future__ import annotations

import re
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TOKEN_PREFIX_PATTERN = re.compile(r"<(\\*+\|)")
_ESCAPED_TOKEN_PREFIX_PATTERN = re.compile(r"<\\(\\*+\|)")


def format_role_header(role: str) -> str:
    """Return the percent-encoded role line that goes between `TURN_START` and the text."""
    return quote(role) + "\n"


def escape(text: str) -> str:
    r"""Escape the special token prefix: `<|` becomes `<\|`, `<\|` becomes `<\\|`, and so on."""
    return _TOKEN_PREFIX_PATTERN.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    """Reverse the escaping applied by `escape`."""
    return _ESCAPED_TOKEN_PREFIX_PATTERN.sub(r"<\1", text)


def parse_conversation(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into one (role, text) pair per turn."""
    turns = (
        turn.removesuffix(TURN_END + "\n") for turn in formatted.split(TURN_START)[1:]
    )
    parts = (turn.partition("\n") for turn in turns)
    return [(unquote(role), unescape(text)) for role, _, text in parts]
