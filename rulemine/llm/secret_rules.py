"""Rules for finding secrets, and the trigrams that a text must hold to match one."""

from __future__ import annotations

import re
from itertools import product
from re import _constants as kinds
from re import _parser as parser
from typing import NamedTuple

MOST_STRINGS = 64  # literal choices kept per part of a pattern before it is cut


class SecretRule(NamedTuple):
    """``pattern`` works in Python and Java; a match counts if ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    SecretRule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", least=20),
    SecretRule("hex", r"[0-9a-f]{24,}", least=24),
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("repository_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

Query = frozenset[frozenset[str]]  # any of these sets of trigrams, all of a set


def _trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i : i + 3] for i in range(len(text) - 2))


def _runs(node: object) -> list[list[str] | None]:
    """A pattern as parts in a row: the strings a part can be, or None where it can be anything."""
    parts: list[list[str] | None] = []
    for kind, value in node:
        if kind is kinds.LITERAL:
            parts.append([chr(value).lower()])
        elif kind is kinds.IN and all(item[0] is kinds.LITERAL for item in value):
            parts.append(sorted({chr(code).lower() for _, code in value}))
        elif kind is kinds.SUBPATTERN:
            parts += _runs(value[3])
        elif kind is kinds.BRANCH:
            choices = [_joined(_runs(choice)) for choice in value[1]]
            parts.append([text for choice in choices for text in choice[0]] if all(len(c) == 1 and c[0] for c in choices) else None)
        elif kind is kinds.MAX_REPEAT and value[1] == 1 and (inner := _joined(_runs(value[2]))) and len(inner) == 1 and inner[0]:
            parts.append(["", *inner[0]] if value[0] == 0 else inner[0])
        elif kind is kinds.MAX_REPEAT and value[0] == value[1] and (inner := _joined(_runs(value[2]))) and len(inner) == 1 and inner[0]:
            parts += inner * value[0]
        else:
            parts.append(None)
    return parts


def _joined(parts: list[list[str] | None]) -> list[list[str] | None]:
    """Neighbouring parts of known strings put together, as long as the choices stay few."""
    out: list[list[str] | None] = []
    for part in parts:
        if part and out and out[-1] and len(out[-1]) * len(part) <= MOST_STRINGS:
            out[-1] = [a + b for a, b in product(out[-1], part)]
        else:
            out.append(part)
    return out


def trigram_query(pattern: str) -> Query | None:
    """Trigrams (lower case) that any match of ``pattern`` must hold, or None if it needs none.

    The text must hold all trigrams of one of the returned sets.  Of a
    pattern's literal parts, the one whose choices are longest is used.
    """
    best: Query | None = None
    longest = 0
    for part in _joined(_runs(parser.parse(pattern))):
        shortest = min(map(len, part)) if part else 0
        if shortest >= 3 and shortest > longest:
            clauses = set(map(_trigrams, part))
            best = frozenset(clause for clause in clauses if not any(other < clause for other in clauses))
            longest = shortest
    return best
