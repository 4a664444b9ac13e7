"""Pack token ids into sequences of several lengths without padding.

Training on sequences of mixed length spares short documents from sharing a long
window with many others.  The window sizes are powers of two, the tiers.  A document
goes to the smallest tier that holds it; what is longer than the largest is cut.  The
longest documents open their windows first, and the gap behind each is filled from
what is shorter, with whole documents where some add up to it, else with a part of
one.  Windows are dealt to training steps so that each step gets about as many tokens,
and as many windows of each size, as the others.

A task packs what it reads, a bounded number of tokens at a time, so nothing is
shuffled.  The last tokens of a task fill a few windows of smaller powers of two.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.llm.common import read, vocabulary_file
from custlens.llm.tokens import text_encoder

#: Part of a document: its number, the ids before the part, and the part's length.
Part = tuple[int, int, int]

_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                     ("window", pa.int32()), ("step", pa.int64()), ("ids", pa.binary())])


class PartPool:
    """Parts of documents waiting for a window, by length; ``tiers`` are the window sizes, largest first."""

    def __init__(self, tiers: tuple[int, ...]):
        self._tiers, self._most = tiers, tiers[0]
        self._parts: list[list[Part]] = [[] for _ in range(self._most + 1)]
        self._lengths = 0  # bit n is set if a part of length n waits
        self._mirrored = 0  # bit most - n is
        self.tokens = 0

    def put(self, part: Part) -> None:
        n = part[2]
        self._parts[n].append(part)
        self._lengths |= 1 << n
        self._mirrored |= 1 << (self._most - n)
        self.tokens += n

    def _take(self, n: int) -> Part:
        part = self._parts[n].pop()
        if not self._parts[n]:
            self._lengths ^= 1 << n
            self._mirrored ^= 1 << (self._most - n)
        self.tokens -= n
        return part

    def _pair(self, gap: int) -> int:
        """The longest of two waiting parts that fill the gap together, or 0."""
        both = self._lengths & (self._mirrored >> (self._most - gap)) if gap > 0 else 0
        n = both.bit_length() - 1
        if n > 0 and 2 * n == gap and len(self._parts[n]) < 2:
            return 0  # halves of the gap are the last pair found, from the longest down
        return max(n, 0)

    def _filling(self, gap: int) -> list[int]:
        """Lengths of one to three whole parts that fill the gap, or none."""
        if self._lengths >> gap & 1:
            return [gap]
        if n := self._pair(gap):
            return [n, gap - n]
        rest = self._lengths & ((1 << gap) - 1)
        while rest:
            first = rest.bit_length() - 1
            rest ^= 1 << first
            n = self._pair(gap - first)
            wanted = [first, n, gap - first - n]
            if n and all(len(self._parts[k]) >= wanted.count(k) for k in wanted):
                return wanted
        return []

    def window(self) -> list[Part]:
        """Parts that fill one window, opened by the longest part; tokens must suffice.

        The smallest tier that whole parts fill is taken, else the smallest that holds the longest part.
        """
        longest = self._lengths.bit_length() - 1
        parts = [self._take(longest)]
        sizes = [t for t in reversed(self._tiers) if t >= longest]
        if longest == sizes[0]:
            return parts
        for size in sizes:
            if lengths := self._filling(size - longest):
                return parts + list(map(self._take, lengths))
        gap = sizes[0] - longest
        while gap:
            n = self._lengths.bit_length() - 1
            doc, start, n = self._take(n)
            parts.append((doc, start, min(n, gap)))
            if n > gap:
                self.put((doc, start + gap, n - gap))
            gap -= parts[-1][2]
        return parts

    def windows(self, keep: int) -> Iterator[list[Part]]:
        """Fill windows until at most ``keep`` tokens wait; with 0, the last windows are smaller powers of two."""
        while self.tokens > keep:
            longest = self._lengths.bit_length() - 1
            if self.tokens >= min(t for t in self._tiers if t >= longest):
                yield self.window()
            else:
                yield self._cut_window(1 << (self.tokens.bit_length() - 1))

    def _cut_window(self, size: int) -> list[Part]:
        parts = []
        while size:
            doc, start, n = self._take(self._lengths.bit_length() - 1)
            parts.append((doc, start, min(n, size)))
            if n > size:
                self.put((doc, start + size, n - size))
            size -= parts[-1][2]
        return parts


def pack_in_tiers(docs: DataFrame, tokenizer_path: str, end_id: int = 0, tiers: tuple[int, ...] = (1024, 512, 256, 128),
                  step_tokens: int = 1 << 17, waiting_tokens: int = 1 << 22) -> DataFrame:
    """Encode every whole text, append ``end_id``, and place all ids in full windows.

    ``tiers`` are powers of two, largest first.  One row per part of a document:
    ``doc_id``, ``start`` (ids before it), ``length``, ``ids_crc32``, ``doc_tokens`` (ids
    of the document), ``sequence_id``, ``offset`` (place in the sequence), ``window`` (the
    sequence's length), ``step`` and ``ids`` (packed little-endian unsigned 32-bit).  A
    step has about ``step_tokens`` tokens or, at the end of a task, fewer.  At most
    about ``waiting_tokens`` tokens and one document are in memory at a time.

    A null text is empty and has the end id alone, repeated rows are packed each, a
    null ``doc_id`` stays null, and an empty table gives no rows.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    most = tiers[0]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(definition, True), end_id.to_bytes(4, "little")
        pool, full = PartPool(tiers), []
        texts: dict[int, tuple] = {}  # per document: its id, its ids, and how many of them wait
        first_id = TaskContext.get().partitionId() << 32
        sequence = step = first_id
        seen = full_tokens = 0

        def placed(keep: int) -> Iterator[pa.RecordBatch]:
            nonlocal sequence, step, full, full_tokens
            windows = sorted([*full, *pool.windows(keep)], key=lambda parts: -sum(n for _, _, n in parts))
            full, full_tokens = [], 0
            steps = max(1, sum(n for parts in windows for _, _, n in parts) // step_tokens)
            rows = []
            for i, parts in enumerate(windows):
                offset, window = 0, sum(n for _, _, n in parts)
                for doc, start, n in parts:
                    doc_id, ids, waiting = texts[doc]
                    part = ids[4 * start: 4 * (start + n)]
                    rows.append((doc_id, start, n, zlib.crc32(part), len(ids) // 4, sequence, offset, window, step + i % steps, part))
                    offset += n
                    if waiting > n:
                        texts[doc] = doc_id, ids, waiting - n
                    else:
                        del texts[doc]
                sequence += 1
            step += steps
            for i in range(0, len(rows), 10_000):
                yield pa.record_batch(list(zip(*rows[i: i + 10_000])), schema=_SCHEMA)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py()) + end
                n = len(ids) // 4
                texts[seen] = doc_id, ids, n
                full += [[(seen, start, most)] for start in range(0, n - most + 1, most)]
                full_tokens += n - n % most
                if n % most:
                    pool.put((seen, n - n % most, n % most))
                seen += 1
                if pool.tokens + full_tokens > waiting_tokens:
                    yield from placed(waiting_tokens // 2)
        if seen:
            yield from placed(0)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pack, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
              "window int, step long, ids binary")


def run_tiered_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of at most 1024 tokens."""
    return pack_in_tiers(read(spark, tables_dir, "documents"), vocabulary_file("byte_bpe_50k.json")).drop("ids")
