"""Secrets in whole texts, also below layers of encoding.

Each text starts a worklist.  A layer is searched for secrets, then for URL escapes, Unicode
escapes, base64 and compressed data; what these decode to joins the worklist, until nothing
new appears.  Escapes are decoded in the whole layer at once, so that a name in plain sight
keeps its escaped value, and wrapped lines of base64 are joined.  Data that was seen before at
the same place is not opened again, so cycles end and every copy of an encoded secret is
reported.  Every layer knows where its characters come from, and a secret found deep down is
reported at the characters of the text that hold it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from pitwall.llm.texts import documents, map_texts

KINDS = ("assign", "access", "hex")
#: Decompressed data is scanned in pieces of about this many octets, so that a small text cannot fill memory.
PIECE = 16 << 20
#: Octets at the end of a piece that the next one repeats, at least.
OVERLAP = 1 << 20
#: An encoded block at the end of a piece is repeated from its start if it is no longer than this.
LONGEST_BLOCK = 64 << 20
#: Compressed octets read at once; they hold a thousand times as many at most.
READ = 16 << 10

_ASSIGN = re.compile(
    r"(?a:(?i:(password|passwd|secret|token|api_?key)))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
_NAMES = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: Long runs hold every hexadecimal secret and every base64 layer.
_RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: A base64 block: runs that follow each other on lines of their own, also with escaped line ends.
_BREAK = re.compile(r"(?:\\r|\r)?(?:\\n|\n)[\x20\t]*")
_BLOCK = re.compile(rf"[A-Za-z0-9+/_-]{{16,}}(?:{_BREAK.pattern}[A-Za-z0-9+/_-]+)*={{0,2}}")
#: An escape, also one whose own sign was escaped over and over, as in ``%252541``.
_ESCAPED = re.compile(r"%(?:25)*([0-9A-Fa-f]{2})|(?<!\\)\\+(?:u005[Cc]|x5[Cc])*(?:u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2}))")

Span = tuple[int, int, int]  # start, index of the kind, end: spans sort as they are reported


class Layer:
    """A text and a function that gives the place in the outermost text of any part of it.

    Decoded octets are held as one character each.  Secrets and encodings are all ASCII, so
    nothing is lost, whatever character set the octets are in.
    """

    def __init__(self, text: str, place: Callable[[int, int], tuple[int, int]] = lambda start, end: (start, end)):
        self.text, self.place = text, place


def _moved(new: list[int], old: list[int]) -> Callable[[int], int]:
    """Where a position was before: ``new[i]`` was ``old[i]``, and what follows moved along."""

    def before(at: int) -> int:
        i = bisect_right(new, at) - 1
        return old[i] + at - new[i]

    return before


def plain_secrets(text: str) -> Iterator[Span]:
    """Secrets that stand in ``text`` as they are; matches too short for their kind are dropped."""
    low = text.lower()
    if any(name in low for name in _NAMES):
        yield from ((m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8)
    if "AKIA" in text:
        yield from ((m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16)
    for run in _RUN.finditer(text):
        if run.end() - run.start() >= 32:
            yield from ((m.start(), 2, m.end()) for m in _HEX.finditer(text, run.start(), run.end()))


def _unescape(layer: Layer) -> Layer | None:
    """The whole layer, its URL and Unicode escapes replaced by what they stand for."""
    parts, new, old = [], [0], [0]
    for m in _ESCAPED.finditer(layer.text):
        parts += layer.text[old[-1] : m.start()], chr(int(m[1] or m[2] or m[3], 16))
        at = new[-1] + m.start() - old[-1]
        new += at, at + 1
        old += m.start(), m.end()
    if not parts:
        return None
    before = _moved(new, old)
    return Layer("".join([*parts, layer.text[old[-1] :]]), lambda start, end: layer.place(before(start), before(end)))


def _unpack(data: bytes) -> Iterator[str]:
    """What all members of gzip or zlib data hold, in overlapping pieces; nothing if it is neither.

    Of damaged data, all that comes before the damage is read.
    """
    at, text = 0, ""
    while data[at : at + 2] == b"\x1f\x8b" or (data[at : at + 1] == b"\x78" and int.from_bytes(data[at : at + 2], "big") % 31 == 0):
        member = zlib.decompressobj(wbits=47)
        parts, size = [text], len(text)
        try:
            while at < len(data) and not member.eof:
                part = data[at : at + READ]
                parts.append(member.decompress(part).decode("latin-1"))
                at += len(part) - len(member.unused_data)
                size += len(parts[-1])
                if size >= PIECE + len(parts[0]):
                    yield (text := "".join(parts))
                    parts = [text[_unfinished(text) :]]
                    size = len(parts[0])
        except zlib.error:
            at = len(data)
        text = "".join(parts)
        while data[at : at + 1] == b"\0":  # padding between members
            at += 1
    if text:
        yield text


def _unfinished(text: str) -> int:
    """Where the piece after ``text`` starts, so that nothing at the end of ``text`` is cut."""
    at = max(0, len(text) - OVERLAP)
    for block in _BLOCK.finditer(text):
        if block.start() < at < block.end():
            if len(text) - block.start() <= LONGEST_BLOCK:
                return block.start()
            # In a block too long to repeat, groups of four characters stay whole.
            return at - (at - max(block.start(), text.rfind("\n", 0, at) + 1)) % 4
    return at


def _runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """The base64 runs of a text as lists of lines: each line alone, and wrapped ones together.

    Wrapped lines are equally long, but for the last, and for a first that starts within a line.
    """
    for block in _BLOCK.finditer(text):
        breaks = [m.span() for m in _BREAK.finditer(text, *block.span())]
        lines = list(zip([block.start(), *(b for _, b in breaks)], [*(a for a, _ in breaks), block.end()], strict=True))
        yield from ([line] for line in lines if line[1] - line[0] >= 16)
        widths, first = [b - a for a, b in lines], 0
        while first < len(lines) - 1:
            last = first + 1
            while last < len(lines) and widths[last] == widths[first]:
                last += 1
            following = last
            if last < len(lines) and widths[last] < widths[first]:
                last += 1
            if last - first > 1:
                yield lines[first:last]
                if first == 1 and widths[0] < widths[1]:
                    yield lines[:last]
            first = following


def _from_base64(layer: Layer, lines: list[tuple[int, int]]) -> tuple[bytes, Callable[[int, int], tuple[int, int]]]:
    """The octets that base64 lines hold and the function that gives their places."""
    run = "".join([layer.text[a:b] for a, b in lines]).rstrip("=").replace("-", "+").replace("_", "/")
    run = run[: len(run) - (len(run) % 4 == 1)]
    before = _moved([0, *accumulate(b - a for a, b in lines[:-1])], [a for a, _ in lines])
    place = lambda a, b: layer.place(before(a * 4 // 3), before(min(len(run), (b - 1) * 4 // 3 + 2) - 1) + 1)
    return base64.b64decode(run + "=" * (-len(run) % 4)), place


def _inner(layer: Layer, seen: set[tuple]) -> Iterator[Layer]:
    """The layers that are encoded in this one, without data ``seen`` before at the same place."""
    text = layer.text
    if ("%" in text or "\\" in text) and (found := _unescape(layer)):
        yield found
    for lines in _runs(text):
        data, place = _from_base64(layer, lines)
        whole = layer.place(lines[0][0], lines[-1][1])
        key = hashlib.blake2b(data, digest_size=16).digest(), whole
        if key not in seen:
            seen.add(key)
            yield Layer(data.decode("latin-1"), place)
            yield from (Layer(piece, lambda *_, whole=whole: whole) for piece in _unpack(data))


def secrets_in(text: str) -> tuple[list[Span], list[Span]]:
    """Secrets that stand in a text as they are, and those found only by decoding it.

    A decoded secret within another of its kind, such as the part on one line, is left out.
    """
    plain = sorted(plain_secrets(text))
    found: set[Span] = set()
    seen: set[tuple] = set()
    # The innermost layer goes first, so that few are held at once.
    work = [_inner(Layer(text), seen)]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        for start, kind, end in plain_secrets(layer.text):
            a, b = layer.place(start, end)
            found.add((a, kind, b))
        work.append(_inner(layer, seen))
    hidden, reach = [], [0] * len(KINDS)
    for start, kind, end in sorted(found.union(plain), key=lambda s: (s[0], -s[2])):
        if end > reach[kind]:
            reach[kind] = end
            hidden.append((start, kind, end))
    return plain, sorted(set(hidden).difference(plain))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _report(texts: list[bytes]) -> list[list]:
    found = [secrets_in(text.decode(errors="replace")) for text in texts]
    counts = [[sum(s[1] == kind for s in plain) for plain, _ in found] for kind in range(len(KINDS))]
    digests = [hashlib.sha256(_joined(plain).encode()).hexdigest() for plain, _ in found]
    return [*counts, digests, [_joined(sorted(plain + hidden)) for plain, hidden in found]]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """The secrets of each row of ``docs(doc_id, text)``; null and empty texts have none.

    ``n_assign``, ``n_access`` and ``n_hex`` count those in plain sight, and ``base_sha256``
    is the digest of their list.  ``spans`` lists all, decoded ones included, as
    ``kind:start:end`` in characters of the text.
    """
    return map_texts(
        docs, _report, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in each document, in plain sight and below layers of encoding."""
    return scan_secrets(documents(spark, tables))
