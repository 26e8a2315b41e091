"""Secret scans that also look inside encoded text: URL escapes, Unicode escapes, base64 and
compressed data, nested in any order."""

from __future__ import annotations

import base64
import binascii
import re
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
#: Only runs this long can pass; shorter ones needn't be looked at.
LONG_HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex")

#: Runs of escapes. An escape's own sign may be escaped any number of times; that is undone at once.
PERCENT = re.compile(r"(?:%(?:25)*[0-9A-Fa-f]{2})+")
ESCAPE = re.compile(r"(?:\\(?:(?:u005[Cc]|x5[Cc])(?=[ux]))*(?:u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2}))+")
SIGN_AGAIN = re.compile(r"(?<=%)(?:25)+(?=[0-9A-Fa-f]{2})|(?<=\\)(?:(?:u005[Cc]|x5[Cc])(?=[ux]))+")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}(?![A-Za-z0-9+/_=-])")
#: A further line of a base64 run that is wrapped over lines.
NEXT_LINE = re.compile(r"\r?\n[ \t]*([A-Za-z0-9+/_-]+={0,2})(?![A-Za-z0-9+/_=-])")
#: ASCII text in UTF-16, of either byte order.
WIDE = re.compile(rb"(?:[^\x00]\x00){4,}")
#: What base64 runs are made of, line ends and the zero bytes of UTF-16 included.
CODED = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-=\r\n\0"
URL_SAFE = bytes.maketrans(b"-_", b"+/")
#: Places inside a base64 run, after what may also be a separator, where packed data seems to start.
PACKED_PART = re.compile(r"(?<=[/_+-])(?:H4sI|eA|eF|eJ|eN)")
#: What data must hold for a secret to be in it, as it stands or encoded again.
WORTH_A_LOOK = re.compile(rb"passw|secret|token|api_?key|AKIA|[0-9a-f]{24}|[A-Za-z0-9+/_-]{16}|%[0-9a-f]{2}%|\\[ux][0-9a-f]{2}", re.IGNORECASE)
#: What runs of escapes are made of.
PERCENT_CODED, ESCAPE_CODED = b"%0123456789abcdefABCDEF", b"\\xu0123456789abcdefABCDEF"

#: Unpacked data is scanned in pieces of about so many bytes, each with so many of the one before.
PIECE, OVERLAP = 1 << 20, 1 << 16
#: Packed bytes given to zlib at once.
BLOCK = 1 << 14

Span = tuple[str, int, int]
#: An encoded part: its start and end, its text if it is one, else the kinds of secrets inside.
Part = tuple[int, int, str | None, frozenset[str]]


def plain_secrets(text: str) -> Iterator[Span]:
    """The secrets that stand in the text as it is, leftmost first and apart for each kind."""
    for m in ASSIGN.finditer(text):
        if m.end(2) - m.start(2) >= 6:
            yield "assign", m.start(), m.end()
    for m in ACCESS.finditer(text):
        if m.end() - m.start() >= 20:
            yield "access", m.start(), m.end()
    for m in LONG_HEX.finditer(text):
        yield "hex", m.start(), m.end()


def _from_percent(run: str) -> str:
    return bytes.fromhex(SIGN_AGAIN.sub("", run).replace("%", "")).decode(errors="replace")


def _from_escape(run: str) -> str:
    units = re.findall(r"\\u(....)|\\x(..)", SIGN_AGAIN.sub("", run))
    data = b"".join(int(a or b, 16).to_bytes(2, "little") for a, b in units)
    return data.decode("utf-16-le", "replace")  # pairs of surrogates make one character


def _from_base64(run: str) -> tuple[str | None, frozenset[str]]:
    """The run's text or, if it holds other or much data, the kinds of secrets in there."""
    body = run.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        data = base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None, frozenset()
    if (text := _readable(data)) is not None:
        return text, frozenset()
    head, pieces = bytearray(), _unpacked(iter([data]))
    for piece in pieces:
        head += piece
        if len(head) > PIECE:
            break
    else:
        if (text := _readable(head)) is not None:
            return text, frozenset()
    return None, _kinds_in(chain([bytes(head)], pieces))


def _from_parts(run: str) -> list[tuple[int, frozenset[str]]]:
    """The kinds of secrets in base64 that starts somewhere inside the run, after a path or a name that looks like
    base64 as well; and the place before which none of it starts.

    Every start has one of four places in the groups of four characters, so four decodings reach them all. Packed
    data only unpacks from its own start."""
    body = run.rstrip("=").replace("-", "+").replace("_", "/")
    starts = [m.end() for m in re.finditer("[/+]", body)]
    found = []
    for shift in range(4):
        part = body[shift:]
        part = part[:-1] if len(part) % 4 == 1 else part
        data = binascii.a2b_base64(part + "=" * (-len(part) % 4))
        if WORTH_A_LOOK.search(data):
            for kind, start, _ in scan(data.decode("latin-1"))[1]:  # one character a byte
                near = shift + start * 4 // 3
                found.append((max((s for s in starts if s <= near and s % 4 == shift), default=shift), frozenset([kind])))
    for m in PACKED_PART.finditer(run):
        text, kinds = _from_base64(run[m.start():])
        if text is not None:
            kinds = frozenset(kind for kind, _, _ in scan(text)[1])
        found.append((m.start(), kinds))
    return [(start, kinds) for start, kinds in dict.fromkeys(found) if kinds]


def _unpacked(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """The data with all its gzip and zlib members unpacked, in pieces of bounded size. What follows the
    last member, or is none, comes as it is."""
    unpack, packed = None, True
    for piece in map(memoryview, pieces):
        while piece:
            if packed and not unpack:
                packed = piece[:1] in (b"\x1f", b"\x78")
                unpack = zlib.decompressobj(wbits=47) if packed else None  # gzip or zlib, as the header says
            if not packed:
                yield bytes(piece)
                break
            block = piece[:BLOCK]
            try:
                out = unpack.decompress(block, PIECE)
                yield out
                piece = piece[len(block) - len(unpack.unconsumed_tail) - len(unpack.unused_data):]
                while not piece and not unpack.eof and out:  # the rest of what these bytes unpack to
                    out = unpack.decompress(b"", PIECE)
                    yield out
            except zlib.error:
                packed = False
                continue
            if unpack.eof:
                unpack = None


def _readable(data: bytes) -> str | None:
    """The data as text, or None if it is none: not UTF-8, or with control characters."""
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return None
    return None if re.search(r"[\x00-\x08\x0e-\x1f\x7f]", text) else text


def _kinds_in(pieces: Iterator[bytes]) -> frozenset[str]:
    """The kinds of secrets in data of any form and length.

    Only a few pieces are held at a time. Each is scanned with the end of the one before it, from the
    start of an encoded run that goes on. A base64 run longer than a piece is decoded and unpacked as it comes.
    """
    found, held = set(), bytearray()
    while True:
        piece = next(pieces, None)
        held += piece or b""
        if piece is not None and len(held) < 2 * PIECE:
            continue
        # Secrets are ASCII, so that what no UTF-8 or UTF-16 explains can be replaced.
        text = WIDE.sub(lambda m: m[0][::2], held).decode(errors="replace")
        found.update(kind for kind, _, _ in scan(text)[1])
        if piece is None:
            return frozenset(found)
        # the encoded run that goes on, if any, is the one that began first
        start, (coded, begins, decoded) = min(((len(held.rstrip(run[0])), run) for run in LONG_RUNS), key=lambda r: r[0])
        if len(held) - start < PIECE:
            held = held[min(start, len(held) - OVERLAP):]
            continue
        long_run = re.compile(begins).search(held, start)
        rest = [held[-OVERLAP:]]
        if long_run:
            found |= _kinds_in(_unpacked(decoded(_rest_of_run(held[long_run.start():], pieces, rest, coded))))
        held = bytearray(rest[0])


def _rest_of_run(piece: bytes | None, pieces: Iterator[bytes], rest: list[bytes], coded: bytes) -> Iterator[bytes]:
    """The run of ``coded`` bytes that ``piece`` starts with; what follows it is left in ``rest``."""
    while piece is not None:
        rest[0] = piece.lstrip(coded)
        yield piece[:len(piece) - len(rest[0])]
        if rest[0]:
            return
        piece = next(pieces, None)


def _decoded(run: Iterator[bytes]) -> Iterator[bytes]:
    left = b""
    for piece in run:
        left += piece.translate(URL_SAFE, b"\r\n\0=")
        whole = len(left) // 4 * 4
        yield binascii.a2b_base64(left[:whole])
        left = left[whole:]
    if len(left) > 1:
        yield binascii.a2b_base64(left + b"=" * (4 - len(left)))


def _unescaped(run: Iterator[bytes], pattern: re.Pattern, decode: Callable[[str], str]) -> Iterator[bytes]:
    """A run of escapes decoded as it comes. An escape that a piece ends in waits for the next one."""
    left = ""
    for piece in run:
        left += piece.decode("ascii")
        whole = max(left.rfind("%"), left.rfind("\\"))
        yield pattern.sub(lambda m: decode(m[0]), left[:whole]).encode()
        left = left[whole:]
    yield pattern.sub(lambda m: decode(m[0]), left).encode()


#: Runs that may be longer than a piece: their bytes, how they begin, and what decodes them as they come.
LONG_RUNS = ((CODED, rb"[A-Za-z0-9+/_-]{16}", _decoded),
             (PERCENT_CODED, rb"%", lambda run: _unescaped(run, PERCENT, _from_percent)),
             (ESCAPE_CODED, rb"\\", lambda run: _unescaped(run, ESCAPE, _from_escape)))


def _runs(pattern: re.Pattern, decode: Callable[[str], str]) -> Callable[[str], Iterator[Part]]:
    return lambda text: ((m.start(), m.end(), decode(m[0]), frozenset()) for m in pattern.finditer(text))


def _base64_parts(text: str, decode: Callable[[str], tuple[str | None, frozenset[str]]],
                  parts: Callable[[str], list[tuple[int, frozenset[str]]]]) -> Iterator[Part]:
    """The text's base64 runs. Lines of one length and a last one that isn't longer are one run if they
    decode to something as such; the last may also be a word that only follows, and then isn't part of it."""
    at = 0
    while m := BASE64.search(text, at):
        lines, ends = [m[0]], [m.end()]
        while len(lines[-1]) == len(m[0]) and lines[-1][-1] != "=" and (
                line := NEXT_LINE.match(text, ends[-1])) and len(line[1]) <= len(m[0]):
            lines.append(line[1])
            ends.append(line.end())
        tries = [(end, *decode("".join(lines[:n]))) for n, end in list(enumerate(ends, 1))[:-3:-1]]
        best = next((t for t in tries if t[1] is not None), None) or next((t for t in tries if t[2]), None)
        if best:
            at = best[0]
            yield m.start(), *best
        else:
            for line, end in zip(lines, ends, strict=True):
                if BASE64.fullmatch(line):
                    yield end - len(line), end, *decode(line)
                    yield from ((end - len(line) + start, end, None, kinds) for start, kinds in parts(line))
            at = ends[-1]


@dataclass
class _Layer:
    """A text and, for each of its characters, where in the original it comes from. ``first`` and
    ``last`` are None for the original itself; ``inner`` marks characters that were encoded."""

    text: str
    first: np.ndarray | None = None
    last: np.ndarray | None = None
    inner: np.ndarray | None = None

    def unwrap(self, parts_of: Callable[[str], Iterator[Part]]) -> tuple[_Layer | None, list[Span]]:
        """The text with every part decoded that is text, None if there is none; and the secrets in
        parts that hold other data."""
        found, spans = [], []
        for start, end, new, kinds in parts_of(self.text):
            if new is not None and new != self.text[start:end]:
                found.append((start, end, new))
            for kind in kinds:
                spans.append((kind, start, end) if self.first is None else
                             (kind, int(self.first[start]), int(self.last[end - 1])))
        if not found:
            return None, spans
        if self.first is None:
            at = np.arange(len(self.text))
            self.first, self.last, self.inner = at, at + 1, np.zeros(len(at), bool)
        texts, parts, done = [], [], 0
        for start, end, new in [*found, (len(self.text), len(self.text), "")]:
            texts += [self.text[done:start], new]
            parts.append((self.first[done:start], self.last[done:start], self.inner[done:start]))
            if new:
                parts.append((np.full(len(new), self.first[start]), np.full(len(new), self.last[end - 1]),
                              np.ones(len(new), bool)))
            done = end
        return _Layer("".join(texts), *map(np.concatenate, zip(*parts, strict=True))), spans

    def secrets(self) -> Iterator[Span]:
        for kind, start, end in plain_secrets(self.text):
            if self.inner is None:
                yield kind, start, end
            elif self.inner[start:end].any():  # others stand in the layer above, too
                yield kind, int(self.first[start:end].min()), int(self.last[start:end].max())


def scan(text: str | None) -> tuple[list[Span], list[Span]]:
    """The secrets of the text as it stands, and those with the ones inside encoded parts added.

    Each layer is scanned, then unwrapped in every way that changes it; the layers that come out
    join the worklist unless the same text was there before, which ends cycles. Parts that hold other
    data than clean text, or unpack to much of it, are scanned by themselves, piece by piece, so that
    a small text can't fill the memory. A secret inside an encoded part gets that part's place in the
    original. Spans are ordered by start, then by kind as in ``KINDS``.
    """
    first = _Layer(text or "")
    plain = sorted(first.secrets(), key=_order)
    found, work, seen = dict.fromkeys(plain), deque([first]), set()
    unpacked, parts = cache(_from_base64), cache(_from_parts)  # most runs stay the same from layer to layer
    decoders = (_runs(PERCENT, _from_percent), _runs(ESCAPE, _from_escape),
                lambda text: _base64_parts(text, unpacked, parts))
    while work:
        layer = work.popleft()
        for parts_of in decoders:
            inner, spans = layer.unwrap(parts_of)
            found |= dict.fromkeys(spans)
            if inner and (key := sha256(inner.text.encode()).digest()) not in seen:
                seen.add(key)
                found |= dict.fromkeys(inner.secrets())
                work.append(inner)
    return plain, sorted(found, key=_order)


def _order(span: Span) -> tuple[int, int, int]:
    return span[1], KINDS.index(span[0]), span[2]


SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                  T.StructField("end", T.LongType())]))


@F.pandas_udf(T.StructType([T.StructField("plain", SPANS), T.StructField("all", SPANS)]))
def _scan_all(texts: pd.Series) -> pd.DataFrame:
    rows = [scan(t) for t in texts]
    return pd.DataFrame({"plain": [r[0] for r in rows], "all": [r[1] for r in rows]})


def secret_spans(text: str | Column) -> Column:
    """A struct of ``plain``, the secrets in the text as it stands, and ``all``, with those inside
    encoded parts; both are arrays of (kind, start, end) in code points, end exclusive. Null and
    empty texts have none."""
    return _scan_all(text)


def mask(text: str | None, spans: list[Span], mark: str = "[secret]") -> str | None:
    """The text with each span, or run of overlapping spans, replaced by ``mark``."""
    out, done = [], 0
    for _, start, end in spans:
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return text if not out else "".join(out) + text[done:]


@F.pandas_udf(T.StringType())
def mask_secrets(texts: pd.Series) -> pd.Series:
    """Texts with every secret, encoded ones included, replaced by ``[secret]``; null stays null."""
    return texts.map(lambda t: mask(t, scan(t)[1]), na_action="ignore")
