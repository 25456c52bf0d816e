"""Pack tokenised documents into fixed windows by the sum-of-squares rule.

Every task packs the documents of its partition as they come.  A document longer
than a window fills whole windows; what remains is placed, uncut, into the fill
level that keeps the sum of squared numbers of partly filled windows smallest,
or into a new window.  An array counts the open windows at each level.  When the
partition ends, the contents of the windows still open are laid end to end and
cut into full windows, and the last tokens into lengths of powers of two, which
need no padding.  Memory is bounded by the open windows, not by the partition.

Odd input: null and empty texts are packed as their closing id alone; repeated
rows are packed each; an empty table gives an empty result; other columns are
ignored.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 2048
END_ID = 1
#: How this byte-level vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=1)
def tokenizer(ranks_file: str, control: tuple[tuple[str, int], ...] = ()) -> tiktoken.Encoding:
    """The byte-level tokenizer of a rank file; ``control`` has further tokens as (text, id)."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=dict(control))


class Packer:
    """Windows under construction; ``closed`` receives (doc, start, ids, doc_tokens, sequence, offset)."""

    def __init__(self, window: int = WINDOW):
        self.window = window
        self.count = np.zeros(window + 1, np.int64)
        self.open: list[list[list]] = [[] for _ in range(window)]
        self.closed: list[tuple] = []
        self.sequences = 0

    def add(self, doc: int | None, ids: np.ndarray) -> None:
        """Place one document."""
        whole = len(ids) - len(ids) % self.window
        for at in range(0, whole, self.window):
            self._close([(doc, at, ids[at : at + self.window], len(ids))])
        if whole < len(ids):
            self._place((doc, whole, ids[whole:], len(ids)))

    def _place(self, piece: tuple) -> None:
        size = len(piece[2])
        last = self.window - size
        level, change = 0, 2 * self.count[size] + 1
        if last:
            # Moving a window from level h to h + size changes the sum by this much; a full one leaves it.
            moved = 2 * (self.count[1 + size :] - self.count[1 : last + 1]) + 2
            moved[-1] = 1 - 2 * self.count[last]
            moved[self.count[1 : last + 1] == 0] = np.iinfo(np.int64).max
            best = int(moved.argmin())
            if moved[best] < change:
                level = best + 1
        held = []
        if level:
            held = self.open[level].pop()
            self.count[level] -= 1
        held.append(piece)
        if level + size == self.window:
            self._close(held)
        else:
            self.open[level + size].append(held)
            self.count[level + size] += 1

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.closed.append((doc, start, ids, total, self.sequences, offset))
            offset += len(ids)
        self.sequences += 1

    def finish(self) -> None:
        """Close what is open: full windows first, then powers of two."""
        rest = [piece for level in self.open[::-1] for held in level for piece in held][::-1]
        left = sum(len(piece[2]) for piece in rest)
        while left:
            room = min(self.window, 1 << (left.bit_length() - 1)) if left < self.window else self.window
            left -= room
            held = []
            while room:
                doc, start, ids, total = rest.pop()
                held.append((doc, start, ids[:room], total))
                if len(ids) > room:
                    rest.append((doc, start + room, ids[room:], total))
                room -= len(held[-1][2])
            self._close(held)
        self.open = [[] for _ in range(self.window)]
        self.count[:] = 0


def pack(
    docs: DataFrame, ranks_file: str, id: str = "doc_id", text: str = "text", window: int = WINDOW, end_id: int = END_ID,
    keep_ids: bool = False, control: dict[str, int] | None = None,
) -> DataFrame:
    """Pieces of documents with their place in the packed sequences.

    ``ranks_file`` is a tokenizer's rank file; it is sent to every executor.
    ``control`` gives the ids of control tokens that are recognised in texts;
    without it their strings are ordinary text.
    Columns: id, start (ids before the piece), length, ids_crc32 (checksum of the
    ids as little-endian 32-bit numbers), doc_tokens (closing id included),
    sequence_id, offset, and with ``keep_ids`` the ids themselves.
    """
    docs.sparkSession.sparkContext.addFile(ranks_file)
    name, known = ranks_file.rsplit("/", 1)[-1], tuple((control or {}).items())

    def batch(pieces: list[tuple], base: int) -> pa.RecordBatch:
        columns = {
            "id": [p[0] for p in pieces], "start": [p[1] for p in pieces], "length": [len(p[2]) for p in pieces],
            "ids_crc32": [zlib.crc32(p[2].astype("<u4").tobytes()) for p in pieces], "doc_tokens": [p[3] for p in pieces],
            "sequence_id": [base + p[4] for p in pieces], "offset": [p[5] for p in pieces],
        }
        arrays = {k: pa.array(v, pa.int64()) for k, v in columns.items()}
        if keep_ids:
            arrays["ids"] = pa.array([p[2].astype(np.int32) for p in pieces], pa.list_(pa.int32()))
        return pa.RecordBatch.from_pydict(arrays)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(SparkFiles.get(name), known).encode_to_numpy
        packer, base = Packer(window), TaskContext.get().partitionId() << 33
        for rows in batches:
            for doc, body in zip(rows.column(0), rows.column(1), strict=True):
                ids = encode(body.as_py() or "", allowed_special="all")
                packer.add(doc.as_py(), np.append(ids.astype(np.uint32), np.uint32(end_id)))
                if len(packer.closed) >= 10_000:
                    yield batch(packer.closed, base)
                    packer.closed = []
        packer.finish()
        if packer.closed:
            yield batch(packer.closed, base)

    return docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(run, PIECES + (", ids array<int>" if keep_ids else ""))
