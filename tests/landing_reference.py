"""A plain-Python reading of landed change lines by the same rules as the Spark parser,
used as a brute-force reference in tests."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

UTC = dt.timezone.utc


class _Dup(Exception):
    pass


class _Number(Decimal):
    """A JSON number with a point or exponent that remembers how it was written."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(pairs)


def parse_object(line: str):
    if not re.search(r"\}\s*$", line):
        return None
    try:
        v = json.loads(line, parse_float=_Number, object_pairs_hook=_no_dups)
    except (ValueError, _Dup):
        return None
    return v if isinstance(v, dict) else None


def raw_values(line: str) -> dict[str, str]:
    """The text of each field of an object's line, as written."""
    decoder, found, at = json.JSONDecoder(), {}, line.index("{") + 1
    skip = lambda k: re.compile(r"[\s,:]*").match(line, k).end()
    while line[at := skip(at)] != "}":
        name, at = decoder.raw_decode(line, at)
        at = skip(at)
        _, end = decoder.raw_decode(line, at)
        found[name], at = line[at:end], end
    return found


def text_of(v, raw: str) -> str:
    return v if isinstance(v, str) else raw
