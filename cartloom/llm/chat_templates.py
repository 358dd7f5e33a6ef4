"""Chat templates as Spark expressions that format turns and parse them back losslessly.

Within a role or text, a backslash is escaped as ``\\0`` and each template control string as a backslash followed by
its index. Content therefore cannot be mistaken for a delimiter, and every output backslash starts an escape sequence.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    lit,
    locate,
    replace,
    split,
    struct,
    substr,
    transform,
)


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``opening``, the role, ``separator``, the text, ``closing`` and a newline."""

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"

    def __post_init__(self):
        for delimiter in (self.opening.strip(), self.separator, self.closing):
            if not re.fullmatch(r"[^\d\\][^\\]*", delimiter):
                raise ValueError(
                    f"The mark {delimiter!r} is empty or could be taken for part of an escape."
                )
        for delimiter in (self.separator, self.closing):
            if any(
                delimiter.startswith(delimiter[offset:])
                for offset in range(1, len(delimiter))
            ):
                raise ValueError(
                    f"The mark {delimiter!r} ends as it starts, so a text could run into it."
                )

    def header(self, role: Column) -> Column:
        """Return the prefix written before a turn's text. A null role is treated as an empty string."""
        return concat(
            lit(self.opening), _escape(role, self._role_controls), lit(self.separator)
        )

    @property
    def footer(self) -> str:
        """The suffix written after a turn's text."""
        return f"{self.closing}\n"

    def escape(self, text: Column) -> Column:
        """Escape the control strings in ``text``. Null is treated as an empty string."""
        return _escape(text, self._text_controls)

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to recover the original text."""
        return _unescape(text, self._text_controls)

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of turns, each with a ``role`` and ``text``."""

        def parse_turn(turn: Column) -> Column:
            role_start = len(self.opening) + 1
            role_stop = locate(self.separator, turn, len(self.opening) + 1)
            role = substr(turn, lit(role_start), role_stop - role_start)
            text = substr(turn, role_stop + len(self.separator))
            return struct(
                _unescape(role, self._role_controls).alias("role"),
                self.unescape(text).alias("text"),
            )

        return transform(
            array_remove(split(formatted, rf"\Q{self.footer}\E"), ""), parse_turn
        )

    @property
    def _text_controls(self) -> list[str]:
        return ["\\", self.opening.strip(), self.closing]

    @property
    def _role_controls(self) -> list[str]:
        return [*self._text_controls, self.separator]


DEFAULT_TEMPLATE = ChatTemplate()
CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>")


def _escape(text: Column, controls: list[str]) -> Column:
    text = coalesce(text, lit(""))
    for i, control in enumerate(controls):
        text = replace(text, lit(control), lit(f"\\{i}"))
    return text


def _unescape(text: Column, controls: list[str]) -> Column:
    for i, control in reversed(list(enumerate(controls))):
        text = replace(text, lit(f"\\{i}"), lit(control))
    return text
