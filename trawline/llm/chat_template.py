"""Render and parse conversations in ChatML format.

    <|im_start|>user
    Hello<|im_end|>
    <|im_start|>assistant
    Hi<|im_end|>

Every control token starts with `<|`. Within a message, a `<` and a `|` separated by zero or more
backslashes are escaped with an extra backslash. This prevents messages from injecting turns and
leaves all other text unchanged. Removing one backslash restores the original message exactly.
"""

import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TO_ESCAPE = re.compile(r"<(?=\\*+\|)")
_ESCAPED = re.compile(r"<\\(?=\\*+\|)")


def escape(text: str) -> str:
    """Escape any sequence that could be parsed as a control token."""
    return _TO_ESCAPE.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Reverse `escape` to restore the original text."""
    return _ESCAPED.sub("<", text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's header, body and footer, percent-encoding special characters in the role."""
    return f"{TURN_START}{quote(role, safe=' ')}\n", escape(text), f"{TURN_END}\n"


def parse_turns(rendered: str) -> Iterator[tuple[str, str]]:
    """Parse a rendered conversation and yield the role and text of each turn."""
    *turns, trailing_text = rendered.split(f"{TURN_END}\n")
    if trailing_text or not all(turn.startswith(TURN_START) for turn in turns):
        raise ValueError("the text is not a sequence of whole turns")
    for turn in turns:
        role, _, body = turn.removeprefix(TURN_START).partition("\n")
        yield unquote(role), unescape(body)
