"""A chat template that delimits every turn and round-trips losslessly.

    <s>[SYS] Be brief. [/SYS][INST] Hello? [/INST][REPLY] Hello.</s>[ROLE] tool [TEXT] 42 [/ROLE]

A control token inside a text is escaped by inserting a backslash after its first character, even if
there are backslashes there already. This prevents turn injection and leaves all other characters unchanged.
"""

import re
from collections.abc import Sequence

Turn = tuple[str, str]

BOS_TOKEN = "<s>"
ROLE_DELIMITERS = {
    "system": ("[SYS] ", " [/SYS]"),
    "user": ("[INST] ", " [/INST]"),
    "assistant": ("[REPLY] ", "</s>"),
}
ROLE_OPEN = "[ROLE] "
ROLE_TEXT = " [TEXT] "
ROLE_CLOSE = " [/ROLE]"

_CONTROL_TOKEN_START = r"<(?=\\*/?s>)|\[(?=\\*/?(?:SYS|INST|REPLY|ROLE|TEXT)\])"
_ESCAPE_PATTERN = re.compile(_CONTROL_TOKEN_START)
_UNESCAPE_PATTERN = re.compile(rf"({_CONTROL_TOKEN_START})\\")
_TURN_PATTERN = re.compile(
    "".join(
        f"{re.escape(opening)}(?P<{role}>.*?){re.escape(closing)}|"
        for role, (opening, closing) in ROLE_DELIMITERS.items()
    )
    + f"{re.escape(ROLE_OPEN)}(?P<role>.*?){re.escape(ROLE_TEXT)}(?P<text>.*?){re.escape(ROLE_CLOSE)}",
    re.DOTALL,
)


def escape(text: str) -> str:
    """Escape the control tokens in a text."""
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def render(turns: Sequence[Turn]) -> str:
    """Render a conversation of (role, text) pairs as a single string."""
    parts = [BOS_TOKEN]
    for role, text in turns:
        opening, closing = ROLE_DELIMITERS.get(role) or (
            ROLE_OPEN + escape(role) + ROLE_TEXT,
            ROLE_CLOSE,
        )
        parts += [opening, escape(text), closing]
    return "".join(parts)


def parse(formatted: str) -> list[Turn]:
    """Parse the output of ``render``, or any consecutive turns of it, into (role, text) pairs."""
    turns = []
    pos = len(BOS_TOKEN) if formatted.startswith(BOS_TOKEN) else 0
    while pos < len(formatted):
        match = _TURN_PATTERN.match(formatted, pos)
        if not match:
            raise ValueError(f"No turn begins at character {pos}.")
        role = match.lastgroup if match["role"] is None else unescape(match["role"])
        turns.append((role, unescape(match[match.lastgroup])))
        pos = match.end()
    return turns
