"""Find credentials in texts, also inside encoded and compressed layers.

Each text starts a worklist. A layer is scanned for secrets. With its percent
and backslash escapes decoded it is one new layer, so that names and values are
seen together; its base64 parts, wrapped ones as a whole, are decoded, decompressed where they hold gzip
or zlib data, and are new layers too, until none is left. Equal parts from the
same place in the text are decoded once, which ends cycles.
Every character of a layer knows the span of the original text it came from,
so findings in any depth point into the text itself.
"""

from __future__ import annotations

import base64
import binascii
import re
import zlib
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlytics.session import ship_package

#: Kinds in their order, with the pattern, the group that is measured and its least length.
KINDS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
)
#: Substrings of which a match has one, in lower case, to pass over texts that can't match.
_NAMES = ("passw", "secret", "token", "apikey", "api_key")
_LONG_HEX = re.compile(r"[0-9a-f]{24,}")
_CODES = re.compile(r"((?:%(?!25|5[Cc])[0-9A-Fa-f]{2})+)|%(25|5[Cc])|\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})")
#: What makes another percent sign or backslash of a decoded one, as in %252525.
_AGAIN = {"%": re.compile("25|5[Cc]"), "\\": re.compile("(?:u00|x)(?:25|5[Cc])")}
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{12,}={0,2}")
_WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{12,}+(?:[\x20\t]*\r?\n[\x20\t>]*[A-Za-z0-9+/_-]++)+={0,2}")
_LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
#: Bytes that the compressed parts of one text may unpack to. A part beyond it is reported as ``packed``, since
#: it could hide anything.
MAX_UNPACKED = 16_000_000


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def scan(text: str) -> list[Span]:
    """The secrets of one layer: leftmost matches that don't overlap within a kind."""
    lower, found = text.lower(), []
    for kind, pattern, group, least in KINDS:
        if kind == "assign" and not any(n in lower for n in _NAMES):
            continue
        pattern = _LONG_HEX if kind == "hex" else pattern  # runs are maximal, so shorter ones can be skipped at once
        found += [Span(kind, *m.span()) for m in pattern.finditer(text) if len(m[group]) >= least]
    return found


class Layer(NamedTuple):
    """A text with the original start and end of each character, both in order; None: it is the original."""

    text: str
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None

    def span(self, start: int, end: int) -> tuple[int, int]:
        return (start, end) if self.starts is None else (int(self.starts[start]), int(self.ends[end - 1]))

    def inner(self, text: str, starts: np.ndarray, ends: np.ndarray) -> Layer:
        """A layer decoded from this one, whose characters came from ``starts`` to ``ends`` here."""
        return Layer(text, starts, ends) if self.starts is None else Layer(text, self.starts[starts], self.ends[ends - 1])


def _unescaped(layer: Layer) -> Layer | None:
    """The layer with URL and Unicode escapes decoded, if it has any. Escapes of
    escape characters are undone at once, however often they are nested."""
    text, starts, ends, at = [], array("q"), array("q"), 0
    while m := _CODES.search(layer.text, at):
        end = m.end()
        code = bytes.fromhex(m[1].replace("%", "")).decode("utf-8", "replace") if m[1] else chr(int(m[2] or m[3] or m[4], 16))
        while code in _AGAIN and (more := _AGAIN[code].match(layer.text, end)):
            code, end = chr(int(more[0][-2:], 16)), more.end()
        text += [layer.text[at:m.start()], code]
        starts.extend(range(at, m.start()))
        ends.extend(range(at + 1, m.start() + 1))
        starts.extend([m.start()] * len(code))
        ends.extend([end] * len(code))
        at = end
    if not at:
        return None
    text.append(layer.text[at:])
    starts.extend(range(at, len(layer.text)))
    ends.extend(range(at + 1, len(layer.text) + 1))
    return layer.inner("".join(text), np.frombuffer(starts, np.int64), np.frombuffer(ends, np.int64))


def _unpacked(data: bytes, room: int) -> bytes | None:
    """Decompressed ``data`` if it is gzip or zlib, ``data`` itself if not, None if it outgrows ``room``.
    All members of a gzip file are unpacked, and what follows them is kept as it is."""
    if data[:2] != b"\x1f\x8b" and (len(data) < 2 or data[0] != 0x78 or (data[0] * 256 + data[1]) % 31):
        return data
    out, at = bytearray(), 0
    while at < len(data):
        machine, begin, size = zlib.decompressobj(47), at, len(out)
        try:
            while not machine.eof and at < len(data):
                part = data[at:at + 4096]
                out += machine.decompress(part, max(room - len(out), 1))
                if machine.unconsumed_tail:
                    return None
                at += len(part) - len(machine.unused_data)
        except zlib.error:
            return bytes(out[:size]) + data[begin:] if begin else data
    return bytes(out)


def _decoded(layer: Layer, lines: list[tuple[int, int]], room: int) -> tuple[Layer | Span, int] | None:
    """The text in a base64 part of one or more lines, if it holds text, and the bytes it was
    decompressed to, if it was. What was compressed always counts as text."""
    part = "".join([layer.text[a:b] for a, b in lines])
    body = part.rstrip("=").replace("-", "+").replace("_", "/")
    body = body[:len(body) - (len(body) % 4 == 1)]
    start, end = lines[0][0], lines[-1][1]
    try:
        raw = base64.b64decode(body + "=" * (-len(body) % 4))
        data = _unpacked(raw, room)
        if data is None:
            return Span("packed", *layer.span(start, end)), room
        text = data.decode("utf-8", "strict" if data is raw else "replace")
    except (binascii.Error, UnicodeDecodeError):
        return None
    if not text:
        return None
    if data is not raw:
        return layer.inner(text, np.full(len(text), start), np.full(len(text), end)), len(data)
    place = np.concatenate([np.arange(a, b) for a, b in lines])
    first = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
    after = np.append(first[1:], len(data))
    return layer.inner(text, place[first * 4 // 3], place[np.minimum(-(-after * 4 // 3), len(part)) - 1] + 1), 0


def _blocks(lines: list[tuple[int, int]]) -> Iterator[list[list[tuple[int, int]]]]:
    """For each run of equally long lines, the ways to read it as wrapped base64, to be tried in order.

    A shorter line after it can be its end or other text, and the line before it
    can be its beginning, after a name in the same line, or other text.
    """
    widths, i = [b - a for a, b in lines], 0
    while i < len(lines):
        j = i + 1
        while j < len(lines) and widths[j] == widths[i]:
            j += 1
        if widths[i] >= 12:
            before, last = max(i - 1, 0), j + (j < len(lines) and widths[j] < widths[i])
            yield [lines[a:b] for a, b in dict.fromkeys([(before, last), (i, last), (before, j), (i, j)]) if b - a > 1]
        i = j


def _base64_layers(layer: Layer, seen: set, room: int) -> list[tuple[Layer | Span, int]]:
    """What the base64 parts of a layer hold, as ``_decoded`` gives it, without the parts in ``seen``; adds them there."""
    out, read = [], set()

    def first(ways: list[list[tuple[int, int]]]) -> bool:
        """Take the first way that decodes."""
        nonlocal room
        for lines in ways:
            place = "".join([layer.text[a:b] for a, b in lines]), layer.span(lines[0][0], lines[-1][1])
            new = None if place in seen else _decoded(layer, lines, room)
            if new:
                seen.add(place)
                out.append(new)
                room -= new[1] if isinstance(new[0], Layer) else 0
            if place in seen:
                # the lines of a plain block say nothing more alone; one of a compressed block can be a part of its own
                read.update(() if new and new[1] else lines)
                return True
        return False

    for m in _WRAPPED.finditer(layer.text):
        lines = [x.span() for x in _LINE.finditer(layer.text, *m.span())]
        if not any([first(ways) for ways in _blocks(lines)]):
            first([lines])
    for m in _BASE64.finditer(layer.text):
        if m.span() not in read:
            first([[m.span()]])
    return out


def find_secrets(text: str | None) -> tuple[list[Span], list[Span]]:
    """The secrets of a text as ``(plain, all)``: those in the text as it stands,
    and with them those of its decoded layers. Sorted by start, then kind."""
    order = {k: i for i, (k, *_) in enumerate(KINDS)}
    key = lambda s: (s.start, order.get(s.kind, len(order)), s.end)
    plain = sorted(scan(text or ""), key=key)
    found, room = set(plain), MAX_UNPACKED
    work, seen = [Layer(text or "")], set()
    while work:
        layer = work.pop()
        if layer.starts is not None:
            found.update(Span(s.kind, *layer.span(s.start, s.end)) for s in scan(layer.text))
        if ("%" in layer.text or "\\" in layer.text) and (plainer := _unescaped(layer)):
            work.append(plainer)
        for new, unpacked in _base64_layers(layer, seen, room):
            if isinstance(new, Span):
                found.add(new)
            else:
                room -= unpacked
                work.append(new)
    return plain, sorted(found, key=key)


_SPANS = "array<struct<kind:string,start:int,end:int>>"


def scan_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``plain_secrets`` and ``secrets``: arrays of ``(kind, start,
    end)`` in characters, end exclusive. Null and empty texts have none.
    Columns of ``docs`` with these names are replaced."""
    ship_package(docs.sparkSession)

    @F.pandas_udf(f"struct<plain:{_SPANS},every:{_SPANS}>")
    def search(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            found = [find_secrets(t) for t in texts]
            rows = lambda spans: [s._asdict() for s in spans]
            yield pd.DataFrame({"plain": [rows(a) for a, _ in found], "every": [rows(b) for _, b in found]})

    kept = docs.drop("plain_secrets", "secrets")
    hit = kept.withColumn("secrets", search(F.col(f"`{text}`")))
    return hit.select(*[F.col(f"`{c}`") for c in kept.columns], F.col("secrets.plain").alias("plain_secrets"), F.col("secrets.every").alias("secrets"))


def redact(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """``text`` with every secret span replaced by ``mask``; overlapping spans share one."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    step = lambda done, s: F.struct(
        F.when(s["end"] <= done["at"], done["out"]).when(s["start"] < done["at"], done["out"])
        .otherwise(F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mask))).alias("out"),
        F.greatest(done["at"], s["end"]).alias("at"))
    finish = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, step, finish)).otherwise(text)
