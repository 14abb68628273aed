"""Glob patterns over list names, as a key-value store's pattern scan takes them.

``*`` matches any run of characters, ``?`` one character, ``[...]`` a class
(``[!...]`` or ``[^...]`` negated, ``a-z`` ranges), and ``\\`` escapes the
next character.  Everything else matches literally and case-sensitively,
over the whole name.
"""

from __future__ import annotations

import re


def glob_to_regex(pattern: str) -> str:
    """Anchored Java regular expression equivalent to ``pattern``."""
    out = ["^"]
    i, n = 0, len(pattern)
    while i < n:
        c = pattern[i]
        if c == "\\" and i + 1 < n:
            out.append(re.escape(pattern[i + 1]))
            i += 2
            continue
        if c == "*":
            out.append("[\\s\\S]*")
        elif c == "?":
            out.append("[\\s\\S]")
        elif c == "[":
            j = pattern.find("]", i + 2 if i + 1 < n and pattern[i + 1] in "!^" else i + 1)
            if j < 0:
                out.append(re.escape(c))
            else:
                body = pattern[i + 1 : j]
                neg = body[:1] in ("!", "^")
                if neg:
                    body = body[1:]
                body = body.replace("\\", "\\\\").replace("[", "\\[")
                out.append("[" + ("^" if neg else "") + body + "]")
                i = j + 1
                continue
        else:
            out.append(re.escape(c))
        i += 1
    out.append(r"\z")
    return "".join(out)


def literal_prefix(pattern: str) -> str:
    """The characters every match must start with (before the first wildcard)."""
    prefix = []
    i = 0
    while i < len(pattern):
        c = pattern[i]
        if c in "*?[":
            break
        if c == "\\" and i + 1 < len(pattern):
            prefix.append(pattern[i + 1])
            i += 2
            continue
        prefix.append(c)
        i += 1
    return "".join(prefix)
