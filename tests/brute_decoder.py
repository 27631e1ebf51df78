"""An independent, row-at-a-time implementation of the log acceptance rule.

Used only by tests, as a brute-force check of the Spark decoder: a small
recursive-descent JSON reader that also allows single-quoted names and
strings, applied to every line, compared with the Spark result.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone
from decimal import Decimal, InvalidOperation

WS = " \t\n\r"
_NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_ESCAPES = {'"': '"', "\\": "\\", "/": "/", "b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t", "'": "'"}


class Bad(Exception):
    pass


class Num:
    """A JSON number kept with its literal text."""

    def __init__(self, text: str):
        self.text = text

    def value(self) -> float:
        return float(self.text)


class Reader:
    def __init__(self, text: str):
        self.s = text
        self.i = 0

    def ws(self):
        while self.i < len(self.s) and self.s[self.i] in WS:
            self.i += 1

    def value(self):
        self.ws()
        if self.i >= len(self.s):
            raise Bad("end")
        c = self.s[self.i]
        if c == "{":
            return self.obj()
        if c == "[":
            return self.arr()
        if c in "\"'":
            return self.string()
        for word, val in (("true", True), ("false", False), ("null", None)):
            if self.s.startswith(word, self.i):
                self.i += len(word)
                return val
        m = _NUMBER.match(self.s, self.i)
        if m:
            self.i = m.end()
            return Num(m.group(0))
        raise Bad(f"unexpected {c!r}")

    def string(self) -> str:
        quote = self.s[self.i]
        self.i += 1
        out = []
        while True:
            if self.i >= len(self.s):
                raise Bad("unterminated")
            c = self.s[self.i]
            if c == quote:
                self.i += 1
                return "".join(out)
            if ord(c) < 0x20:
                raise Bad("control character")
            if c == "\\":
                self.i += 1
                if self.i >= len(self.s):
                    raise Bad("unterminated")
                e = self.s[self.i]
                if e == "u":
                    hexdigits = self.s[self.i + 1 : self.i + 5]
                    if not re.fullmatch(r"[0-9a-fA-F]{4}", hexdigits):
                        raise Bad("escape")
                    out.append(chr(int(hexdigits, 16)))
                    self.i += 5
                    continue
                if e not in _ESCAPES:
                    raise Bad("escape")
                out.append(_ESCAPES[e])
                self.i += 1
                continue
            out.append(c)
            self.i += 1

    def obj(self):
        self.i += 1
        pairs = []
        self.ws()
        if self.i < len(self.s) and self.s[self.i] == "}":
            self.i += 1
            return dict(pairs)
        while True:
            self.ws()
            if self.i >= len(self.s) or self.s[self.i] not in "\"'":
                raise Bad("name")
            name = self.string()
            self.ws()
            if self.i >= len(self.s) or self.s[self.i] != ":":
                raise Bad("colon")
            self.i += 1
            pairs.append((name, self.value()))
            self.ws()
            if self.i < len(self.s) and self.s[self.i] == ",":
                self.i += 1
                continue
            if self.i < len(self.s) and self.s[self.i] == "}":
                self.i += 1
                return dict(pairs)
            raise Bad("object end")

    def arr(self):
        self.i += 1
        items = []
        self.ws()
        if self.i < len(self.s) and self.s[self.i] == "]":
            self.i += 1
            return items
        while True:
            items.append(self.value())
            self.ws()
            if self.i < len(self.s) and self.s[self.i] == ",":
                self.i += 1
                continue
            if self.i < len(self.s) and self.s[self.i] == "]":
                self.i += 1
                return items
            raise Bad("array end")


def _plain(v):
    if isinstance(v, Num):
        return json.loads(v.text)
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, Num):
        return v.text
    return json.dumps(_plain(v), separators=(",", ":"), ensure_ascii=False)


def _as_long(v):
    if isinstance(v, bool) or v is None:
        return None
    text = v.text if isinstance(v, Num) else v if isinstance(v, str) else None
    if text is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text):
        return None
    try:
        d = Decimal(text)
    except InvalidOperation:
        return None
    if d != d.to_integral_value() or not (-(2**63) <= d <= 2**63 - 1):
        return None
    return int(d)


def decode(text: str | None):
    """Return the nine typed fields as a tuple, or None when the line is rejected."""
    if text is None:
        return None
    r = Reader(text)
    try:
        v = r.value()
        r.ws()
        if r.i != len(r.s):
            return None
    except Bad:
        return None
    if not isinstance(v, dict):
        return None
    out = {}
    for name in ("user_id", "ip", "timestamp", "http_request", "user_agent"):
        t = _as_text(v.get(name))
        if t is None:
            return None
        out[name] = t
    for name in ("http_response", "num_bytes"):
        n = _as_long(v.get(name))
        if n is None:
            return None
        out[name] = n
    for name in ("lat", "lng"):
        x = v.get(name)
        if x is None:
            out[name] = None
        elif isinstance(x, Num):
            out[name] = x.value()
        else:
            return None
    return tuple(out[k] for k in ("user_id", "ip", "lat", "lng", "timestamp", "http_request", "user_agent", "http_response", "num_bytes"))


_ISO = re.compile(r"(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})?")


def instant_nanos(ts: str):
    """Epoch nanoseconds written in an ISO-8601 string, or None when it does not read."""
    m = _ISO.fullmatch(ts)
    if not m:
        return None
    zone = m.group(3) or "Z"
    zone = "+00:00" if zone == "Z" else zone
    try:
        whole = datetime.fromisoformat(m.group(1) + zone)
    except ValueError:
        return None
    seconds = int(whole.astimezone(timezone.utc).timestamp())
    return seconds * 1_000_000_000 + int((m.group(2) or "").ljust(9, "0"))


def event_millis(ts: str):
    n = instant_nanos(ts)
    return None if n is None else n // 1_000_000
