"""Secrets in texts, also below layers of URL, Unicode, base64 and compressed encoding.

A worklist holds decoded layers.  Each is scanned, and every encoded run in it is unwrapped to a new layer until
nothing new appears.  A layer seen before at the same place is not opened again, so encodings that decode to
themselves end, while each copy of a secret is found.
Each layer knows which stretch of the original text its characters come from.

Base64 may be wrapped, and may follow or precede other letters.  So each run is decoded from all four offsets, line by
line and with its lines joined, and every stretch of text or compressed data in the result is a layer.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lyceum.sources.tables import read_table

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ENCODED = re.compile(
    r"(?P<url>(?:%[0-9A-Fa-f]{2})+)|(?P<unicode>(?:\\u[0-9A-Fa-f]{4})+)|(?P<base64>[A-Za-z0-9+/_-]{16,}(?:\r?\n[A-Za-z0-9+/_-]+)*={0,2})"
)
LINE = re.compile(r"[^\r\n=]+")
# No secret is shorter than 12 characters, plain or encoded.
READABLE = re.compile(r"[^\x00-\x08\x0e-\x1f\udc80-\udcff]{12,}")
COMPRESSED = re.compile(rb"\x1f\x8b|[\x08\x18\x28\x38\x48\x58\x68\x78](?=.)", re.DOTALL)
CONTROL = re.compile(r"[\x00-\x08\x0e-\x1f]")
# Everything up to the last single space that is not beside the sign of an assignment.
BETWEEN_WORDS = re.compile(r".*[^\s:=]\x20(?=[^\s:=])", re.DOTALL)
# Bytes that compressed data is unfolded to at a time.
UNFOLD_STEP = 1 << 20


class Span(NamedTuple):
    start: int
    kind: int
    end: int


class Stretch(NamedTuple):
    """Characters of a layer from ``at`` on: each from the next ``each`` characters of the original text after ``start``, or,
    if ``each`` is 0, all from the whole of ``start`` to ``end``."""

    at: int
    start: int
    end: int
    each: int


class Layer(NamedTuple):
    text: str
    stretches: list[Stretch]

    def _stretch(self, at: int) -> int:
        return bisect_right(self.stretches, at, key=lambda s: s.at) - 1

    def source(self, a: int, b: int) -> tuple[int, int]:
        """The stretch of the original text that characters ``a`` to ``b`` come from."""
        first, last = self.stretches[self._stretch(a)], self.stretches[self._stretch(b - 1)]
        return first.start + (a - first.at) * first.each, last.start + (b - last.at) * last.each if last.each else last.end

    def part(self, a: int, b: int, at: int) -> Iterator[Stretch]:
        """The stretches of characters ``a`` to ``b``, for use in another layer from ``at`` on."""
        for i in range(self._stretch(a), len(self.stretches)):
            s = self.stretches[i]
            if s.at >= b:
                break
            begin = max(a, s.at)
            yield Stretch(at + begin - a, s.start + (begin - s.at) * s.each, s.end, s.each)


def scan(text: str) -> Iterator[Span]:
    """Spans of plain secrets: leftmost, without overlap within a kind."""
    for m in ASSIGN.finditer(text):
        if m.end(2) - m.start(2) >= 6:
            yield Span(m.start(), 0, m.end())
    for kind, pattern in ((1, ACCESS), (2, HEX)):
        for m in pattern.finditer(text):
            yield Span(m.start(), kind, m.end())


def _unfolded(chunks: Iterable[bytes | memoryview], by: zlib._Decompress | None = None) -> Iterator[bytes]:
    """The content of gzip or zlib data, a piece at a time."""
    by = by or zlib.decompressobj(47)
    for data in chunks:
        while not by.eof:
            part, data = by.decompress(data, UNFOLD_STEP), by.unconsumed_tail
            if part:
                yield part
            elif not data:
                break


def _is_text(chunks: Iterable[bytes]) -> bool:
    """Whether bytes are text without control characters.  Reads them to the end."""
    decoder, good = codecs.getincrementaldecoder("utf-8")(), True
    for data in chunks:
        try:
            good = good and not CONTROL.search(decoder.decode(data))
        except UnicodeDecodeError:
            good = False
    return good and not decoder.getstate()[0]


def _compressed_text(data: bytes | memoryview) -> tuple[bytes | memoryview, int] | None:
    """The innermost compressed layer of ``data`` and the length of the outermost, or None if no text is below."""
    if data[:2] != b"\x1f\x8b" and (len(data) < 2 or data[0] & 15 != 8 or (data[0] << 8 | data[1]) % 31):
        return None
    outer, opened = zlib.decompressobj(47), set()  # compressed data can unfold to itself
    try:
        text = _is_text(_unfolded([data], outer))
        size = len(data) - len(outer.unused_data)
        while not text:
            text = _is_text(_unfolded(_unfolded([data])))
            data = b"".join(_unfolded([data]))  # compressed again, so short beside its content
            if data in opened:
                return None
            opened.add(data)
    except zlib.error:
        return None
    return data, size


def _windows(data: bytes | memoryview) -> Iterator[str]:
    """The text in compressed data, cut only where no secret or encoded run can go on."""
    decoder, text, least = codecs.getincrementaldecoder("utf-8")(), "", UNFOLD_STEP
    for part in _unfolded([data]):
        text += decoder.decode(part)
        if len(text) >= least:
            if cut := BETWEEN_WORDS.match(text):
                yield cut.group()
                text, least = text[cut.end() :], UNFOLD_STEP
            else:
                least = 2 * len(text)
    yield text


def _payloads(run: str, lines: list[tuple[int, int]], end: int) -> Iterator[tuple[str, list[tuple[int, int, int]]]]:
    """Texts in one base64 run, whose characters come from ``lines`` and end, with padding, at ``end``.

    With each text come places ``(at, start, end)``: from character ``at`` on, the source is ``start`` to ``end``.  A
    character's source begins where the payload or its line does, and ends likewise.
    """
    first = np.cumsum([0] + [b - a for a, b in lines])  # of each line, its place in the run
    begins, ends = (np.array(x) for x in zip(*lines))
    ends[-1] = end
    plain = run.translate({ord("-"): "+", ord("_"): "/"})

    def marks_of(head: int, tail: int) -> np.ndarray:
        """Where the sources of characters can begin, for a text from ``head`` to ``tail`` in the run."""
        marks = [head, *first[1:-1][first[1:-1] > head]]
        if head:  # what comes before a separator may look like text by chance
            marks += [i + 1 for i in range(head + (offset - head - 1) % 4, min(tail, head + 16), 4) if run[i] in "/_-"][:1]
        return np.unique(marks)

    def sources(a: np.ndarray, b: np.ndarray, marks: np.ndarray, tail: int) -> tuple[np.ndarray, np.ndarray]:
        """Sources of characters that are decoded from ``a`` to ``b`` in the run."""
        mark = marks[np.searchsorted(marks, a, "right") - 1]
        line = np.searchsorted(first, mark, "right") - 1
        last = np.searchsorted(first, b - 1, "right") - 1
        return begins[line] + mark - first[line], np.where(tail >= first[last + 1], ends[last], begins[last] + tail - first[last])

    def placed(text: str, at: int, size: int) -> list[tuple[int, int, int]]:
        """Places of a text in the decoded bytes from ``at`` on."""
        tail, found = offset + ((at + size) * 4 + 2) // 3, []
        marks = marks_of(offset + at * 4 // 3, tail)
        for done in range(0, len(text), UNFOLD_STEP):
            codes = np.frombuffer(text[done : done + UNFOLD_STEP].encode("utf-32-le"), np.uint32)
            stop = at + np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))
            start, close = sources(offset + np.append(at, stop[:-1]) * 4 // 3, offset + (stop * 4 + 2) // 3, marks, tail)
            new = np.flatnonzero(np.append(True, (np.diff(start) != 0) | (np.diff(close) != 0)))
            found += zip((new + done).tolist(), start[new].tolist(), close[new].tolist())
            at = int(stop[-1])
        return found

    for offset in range(4):
        part = plain[offset:]
        part = part[: len(part) - (len(part) % 4 == 1)]
        data = base64.b64decode(part + "=" * (-len(part) % 4))
        text, at, done = data.decode("utf-8", "surrogateescape"), 0, 0
        for m in READABLE.finditer(text):
            at += len(text[done : m.start()].encode("utf-8", "surrogateescape"))
            size = len(m.group().encode())
            yield m.group(), placed(m.group(), at, size)
            at, done = at + size, m.end()
        for m in COMPRESSED.finditer(data):
            if found := _compressed_text(memoryview(data)[m.start() :]):
                head, tail = offset + m.start() * 4 // 3, offset + ((m.start() + found[1]) * 4 + 2) // 3
                start, close = sources(np.array([head]), np.array([tail]), marks_of(head, tail), tail)
                for inner in _windows(found[0]):
                    yield inner, [(0, int(start[0]), int(close[0]))]


def unwrap(layer: Layer) -> Iterator[Layer]:
    """The next layers: the text with its URL and Unicode escapes replaced, and the content of each base64 run and of each
    compressed run alone."""
    out, stretches, size, done = [], [], 0, 0
    for m in ENCODED.finditer(layer.text):
        if m.lastgroup == "base64":
            lines = [x.span() for x in LINE.finditer(layer.text, *m.span())]
            for some in ([lines] if len(lines) > 1 else []) + [[x] for x in lines]:
                run = "".join(layer.text[a:b] for a, b in some)
                for inner, places in _payloads(run, some, m.end() if some[-1] == lines[-1] else some[-1][1]):
                    yield Layer(inner, [Stretch(at, *layer.source(a, b), 0) for at, a, b in places])
            continue
        start, end = layer.source(*m.span())
        if m.lastgroup == "url":
            each, data = 3, bytes.fromhex(m.group().replace("%", ""))
            if not _is_text([data]):
                if found := _compressed_text(data):
                    yield from (Layer(text, [Stretch(0, start, end, 0)]) for text in _windows(found[0]))
                continue
            inner = data.decode()
        else:
            each, inner = 6, bytes.fromhex(m.group().replace("\\u", "")).decode("utf-16-be", "replace")
        if done < m.start():
            out.append(layer.text[done : m.start()])
            stretches += layer.part(done, m.start(), size)
            size += m.start() - done
        exact = len(inner) * each == end - start  # one character for each escape
        out.append(inner)
        stretches.append(Stretch(size, start, end, each if exact else 0))
        size, done = size + len(inner), m.end()
    if done:
        if done < len(layer.text):
            out.append(layer.text[done:])
            stretches += layer.part(done, len(layer.text), size)
        yield Layer("".join(out), stretches)


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """Plain secrets, and all secrets with those below encodings at the stretch of text that holds them.

    Only one layer of each depth is held at a time, and compressed text in windows, so highly compressed data needs little memory.
    """
    plain = sorted(scan(text))
    found, seen, work = set(plain), set(), [unwrap(Layer(text, [Stretch(0, 0, len(text), 1)]))]
    while work:
        if (inner := next(work[-1], None)) is None:
            work.pop()
        elif inner.text:
            place = (hashlib.sha256(inner.text.encode("utf-8", "surrogatepass")).digest(), *inner.source(0, len(inner.text)))
            if place not in seen:
                seen.add(place)
                for s in scan(inner.text):
                    start, end = inner.source(s.start, s.end)
                    found.add(Span(start, s.kind, end))
                work.append(unwrap(inner))
    return plain, sorted(found)


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``.

    Counts and digest cover the plain secrets, ``spans`` also those below encodings, as ``kind:start:end`` in code
    points of the text.  A null text is empty.  Repeated rows come back as often as they came.  A text is read whole,
    whatever its length.  Other columns are ignored.
    """
    result = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                plain, spans = find_secrets(text.as_py() or "")
                counts = [sum(s.kind == k for s in plain) for k in range(len(KINDS))]
                rows.append((*counts, hashlib.sha256(_joined(plain).encode()).hexdigest(), _joined(spans)))
            types = [pa.int64()] * 3 + [pa.string()] * 2
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", *(c.split()[0] for c in result.split(", "))])

    return docs.select("doc_id", "text").mapInArrow(found, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {result}")


def run_secret_scans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return scan_secrets(read_table(spark, sf_dir, "documents"))
