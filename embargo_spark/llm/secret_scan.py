"""Find credentials in texts, also behind layers of URL, Unicode, base64 and compressed encoding.

A worklist starts with the text itself.  Each layer is scanned for credentials
and for encoded stretches; every stretch that decodes to readable text becomes a
layer of its own, with each of its characters mapped to the characters of the
original text that encode it.  The list runs empty when nothing decodes further;
a layer seen before at the same place is not opened again, which ends cycles.
Credentials found in inner layers are reported as spans of the original text.

Layers are opened one at a time.  Compressed content becomes several layers of
``BLOCK_BYTES``, each of which repeats the last ``OVERLAP`` characters of the one
before, so a layer of any size is scanned whole in bounded memory.

Odd input: null and empty texts have no spans; repeated rows are scanned alike;
other columns are ignored.
"""

from __future__ import annotations

import base64
import binascii
import codecs
import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4_000_000
OVERLAP = 100_000
KINDS = ("assign", "access", "hex")
MASK = "[SECRET]"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

#: Begins only after a blank, a percent sign or the start, so that long runs are read once.
_URL = re.compile(r"(?<![^\s%])[^\s%]*(?:%[0-9A-Fa-f]{2}[^\s%]*)+")
_URL_UNIT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_ESCAPE = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|&#x[0-9A-Fa-f]{1,6};|&#[0-9]{1,7};)")
_BASE64 = re.compile(r"[A-Za-z0-9+/]{16,}={0,2}")
_URL_BASE64 = re.compile(r"[A-Za-z0-9_-]{16,}={0,2}")
#: Where wrapped base64 may begin: a run that ends its line, of any length if a long one follows.
_WRAPPED = re.compile(r"(?<![\w+/-])(?:[A-Za-z0-9+/_-]{16,}+(?=[^\S\n]*\n)|[A-Za-z0-9+/_-]++(?=[^\S\n]*\n[^\S\n]*[A-Za-z0-9+/_-]{16}))", re.ASCII)
_NEXT_LINE = re.compile(r"[^\S\n]*\n[^\S\n]*([A-Za-z0-9+/_-]+)")
_PADDING = re.compile(r"={0,2}")
_URL_SAFE = str.maketrans("-_", "+/")

#: A layer: how it was encoded, its text, and for each character the first and last original character behind it.
Layer = tuple[str, str, np.ndarray, np.ndarray]
Piece = tuple[str, np.ndarray, np.ndarray]


def scan(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the credentials that stand openly in ``text``."""
    found = []
    lowered = text.lower()
    if any(w in lowered for w in _ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]


def _plain(text: str, start: int, end: int) -> Piece:
    """A stretch of the layer above that stands for itself."""
    at = np.arange(start, end)
    return text[start:end], at, at


def _joined(kind: str, pieces: list[Piece]) -> Layer:
    texts, first, last = zip(*pieces, strict=True)
    return kind, "".join(texts), np.concatenate(first), np.concatenate(last)


def _by_bytes(data: bytes, first: np.ndarray, last: np.ndarray) -> Piece | None:
    """Decode UTF-8 ``data``; ``first`` and ``last`` have the characters behind each byte."""
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return None
    starts = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
    return text, first[starts], last[np.append(starts[1:], len(data)) - 1]


def _urls(text: str) -> Iterator[Layer]:
    """Runs without blanks that hold percent escapes, decoded."""
    for run in _URL.finditer(text) if "%" in text else ():
        pieces, at = [], run.start()
        for unit in _URL_UNIT.finditer(text, run.start(), run.end()):
            data = bytes.fromhex(unit[0].replace("%", ""))
            place = unit.start() + 3 * np.arange(len(data))
            pieces += [_plain(text, at, unit.start()), _by_bytes(data, place, place + 2) or _plain(text, *unit.span())]
            at = unit.end()
        yield _joined("url", [*pieces, _plain(text, at, run.end())])


def _escapes(text: str) -> Iterator[Layer]:
    """The whole layer with Unicode and character escapes replaced, if it has any."""
    if ("\\" in text or "&#" in text) and _ESCAPE.search(text):
        pieces, at = [], 0
        for unit in _ESCAPE.finditer(text):
            body = unit[0].strip("\\u&#;")
            code = int(body.lstrip("x"), 16 if unit[0][0] == "\\" or body[0] == "x" else 10)
            plain = code < 0x110000 and not 0xD800 <= code < 0xE000
            pieces += [_plain(text, at, unit.start()), (chr(code) if plain else "�", np.array([unit.start()]), np.array([unit.end() - 1]))]
            at = unit.end()
        yield _joined("unicode", [*pieces, _plain(text, at, len(text))])


def _packed(data: bytes) -> bool:
    """Whether ``data`` begins like gzip or zlib content."""
    return data[:2] == b"\x1f\x8b" or (data[:1] == b"\x78" and len(data) > 2 and int.from_bytes(data[:2], "big") % 31 == 0)


def _readable(text: str) -> bool:
    return "".join(text.split()).isprintable()


def _unpacked(data: bytes) -> Iterator[str]:
    """Readable text in gzip or zlib ``data``, in overlapping blocks; ends where it is damaged or no text."""
    unpack, decode, held = zlib.decompressobj(47), codecs.getincrementaldecoder("utf-8")(), ""
    while data and not unpack.eof:
        try:
            new = decode.decode(unpack.decompress(data, BLOCK_BYTES))
        except (zlib.error, UnicodeDecodeError):
            return
        data = unpack.unconsumed_tail
        if not _readable(new):
            return
        if new:
            yield held + new
            held = new[-OVERLAP:]


def _wrapped(text: str) -> Iterator[list[tuple[int, int]]]:
    """Stretches of base64 that go on over line breaks: lines of equal width and a last one of up to that width.

    The first line may have another width, as a name can stand before it.  The
    last one may be a word that follows, so the lines also come without it.
    """
    done = 0
    for run in _WRAPPED.finditer(text):
        if run.start() < done:
            continue
        lines, width = [run.span()], 0
        while line := _NEXT_LINE.match(text, lines[-1][1]):
            n = line.end(1) - line.start(1)
            width = width or max(n, len(run[0]))
            if n > width:
                break
            lines.append(line.span(1))
            if n < width:
                break
        if len(lines) == 1:
            continue
        short = lines[-1][1] - lines[-1][0] < width
        if len(run[0]) == width:
            done = lines[-1 - short][1]
        yield [*lines[:-1], (lines[-1][0], _PADDING.match(text, lines[-1][1]).end())]
        if short and len(lines) > 2:
            yield lines[:-1]


def _base64(text: str) -> Iterator[Layer]:
    """Base64 runs that hold readable or compressed text; a part of one that was opened is not tried by itself."""
    opened: list[tuple[int, int]] = []
    runs = list(_wrapped(text)) if "\n" in text else []
    runs += [[m.span()] for m in _URL_BASE64.finditer(text) if "-" in m[0] or "_" in m[0]]
    runs += [[m.span()] for m in _BASE64.finditer(text)]
    for lines in runs:
        start, end = lines[0][0], lines[-1][1]
        if any(a <= start and end <= b for a, b in opened):
            continue
        body = "".join(text[a:b] for a, b in lines).rstrip("=").translate(_URL_SAFE)
        if len(body) % 4 == 1:
            body = body[:-1]
        try:
            data = base64.b64decode(body + "=" * (-len(body) % 4))
        except binascii.Error:
            continue
        found = False
        for content in _unpacked(data) if _packed(data) else ():
            found = True
            yield "base64+deflate", content, np.broadcast_to(start, len(content)), np.broadcast_to(end - 1, len(content))
        if not found:
            at = np.concatenate([np.arange(a, b) for a, b in lines])
            byte = np.arange(len(data))
            piece = _by_bytes(data, at[byte * 4 // 3], at[np.minimum(len(at), (byte * 4 + 7) // 3) - 1])
            found = bool(piece) and _readable(piece[0])
            if found:
                yield "base64", *piece
        if found:
            opened.append((start, end))


def _behind(index: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Original characters behind those of the layer above; a constant takes no memory."""
    return np.broadcast_to(above[index[0]], index.shape) if index.strides == (0,) else above[index]


def find_secrets(text: str | None) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, layers) of every credential, ``layers`` naming the encodings around it ("" if none)."""
    if not text:
        return []

    def inside(layer: str) -> Iterator[Layer]:
        for decode in (_urls, _escapes, _base64):
            yield from decode(layer)

    found = {(a, k, b): "" for a, k, b in scan(text)}
    seen = set()
    open_layers: list[tuple[Iterator[Layer], np.ndarray | None, np.ndarray | None, str]] = [(inside(text), None, None, "")]
    while open_layers:
        layers, above_first, above_last, path = open_layers[-1]
        kind, inner, first, last = next(layers, ("", "", None, None))
        if not kind:
            open_layers.pop()
        elif inner:
            if path:
                first, last = _behind(first, above_first), _behind(last, above_last)
            key = (hashlib.blake2b(inner.encode("utf-8", "surrogatepass"), digest_size=16).digest(), int(first[0]), int(last[-1]))
            if key not in seen:
                seen.add(key)
                way = f"{path}/{kind}" if path else kind
                for a, k, b in scan(inner):
                    found.setdefault((int(first[a]), k, int(last[a:b].max()) + 1), way)
                open_layers.append((inside(inner), first, last, way))
    return [(*key, path) for key, path in sorted(found.items())]


SPANS = "array<struct<kind:string,start:long,end:long,layers:string>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("layers", pa.string())]))


def secret_spans(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, spans) of every row, spans in order of start and kind, in code points."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[{"kind": KINDS[k], "start": a, "end": b, "layers": path} for a, k, b, path in find_secrets(t.as_py())] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, _ARROW_SPANS)], names=["id", "spans"])

    return docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(run, f"id long, spans {SPANS}")


def mask(text: str | None) -> str | None:
    """``text`` with every stretch that holds a credential replaced by a mark."""
    spans = find_secrets(text)
    if not spans:
        return text
    out, at = [], 0
    for start, _, end, _ in spans:
        if start >= at:
            out += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*out, text[at:]])


def masked(text: Column) -> Column:
    """Column of texts with their credentials replaced by a mark; null stays null."""

    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(mask, na_action="ignore")

    return run(text)


def mask_secrets(docs: DataFrame, text: str = "text", chars: str = "n_chars") -> DataFrame:
    """``docs`` with the credentials of every text masked; column ``chars``, if there is one, is counted anew where a text changed."""
    names = docs.columns
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("_doc")).withColumn("_text", masked(F.col(f"_doc.{text}")))
    new = {text: F.col("_text")}
    if chars in names:
        same = F.col("_text").eqNullSafe(F.col(f"_doc.{text}"))
        new[chars] = F.when(same, F.col(f"_doc.{chars}")).otherwise(F.length("_text")).cast(docs.schema[chars].dataType)
    return rows.select(*[new.get(c, F.col(f"_doc.`{c}`")).alias(c) for c in names])
