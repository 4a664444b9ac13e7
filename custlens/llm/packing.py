"""Pack token pieces into as few equal-length sequences as possible.

Only the lengths matter for packing, and there are no more distinct lengths than
places in a sequence.  So the search runs on the histogram of lengths, whose size
does not grow with the corpus, and finds patterns with how often each is used.
Pieces then take the patterns' places by their rank among pieces of equal length.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.llm.common import read, running_sums, uniform, vocabulary_file, written
from custlens.llm.tokens import text_encoder

Pattern = tuple[int, tuple[int, ...]]  # how many sequences are filled alike, and with which lengths


def least_sequences(counts: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences needed; ``counts[n]`` pieces have length n.

    For every a: pieces longer than capacity - a can share with none of length a
    or more, and those over half the capacity not with each other.
    """
    lengths = np.arange(capacity + 1)
    pieces, tokens = np.cumsum(counts), np.cumsum(counts * lengths)
    half = capacity // 2
    a = np.arange(1, half + 1)
    large = pieces[-1] - pieces[half]
    room = (pieces[capacity - a] - pieces[half]) * capacity - (tokens[capacity - a] - tokens[half])
    small = tokens[half] - tokens[a - 1]
    extra = np.maximum(0, -((room - small) // capacity)) if len(a) else np.zeros(1, int)
    return int(max(-(-tokens[-1] // capacity), large + extra.max()))


def fillings(counts: np.ndarray, room: int, keep: int | None, max_steps: int | None = 400) -> list[tuple[int, ...]]:
    """Up to ``keep`` ways to fill ``room`` with available pieces, least waste first.

    A filling to which another piece could be added is dominated and left out,
    and the search ends at one that leaves no waste.  None for ``keep`` and ``max_steps`` gives every undominated filling.
    """
    if room and counts[room] and keep is not None:
        return [(room,)]
    present = np.where(counts[: room + 1] > 0, np.arange(room + 1), 0)
    fits = np.maximum.accumulate(present).tolist()  # the longest piece of at most this length
    found: dict[tuple[int, ...], int] = {}  # with the waste of each
    steps, limit = 0, math.inf if max_steps is None else max_steps

    def fill(rest: int, top: int, chosen: dict[int, int]) -> bool:
        """Go on with pieces up to ``top``, equal ones together, so the depth is at most the root of twice the room."""
        nonlocal steps
        piece = fits[min(rest, top)]
        while piece:
            for times in range(min(int(counts[piece]), rest // piece), 0, -1):
                steps += 1
                if fill(rest - times * piece, piece - 1, {**chosen, piece: times}) or steps > limit:
                    return True
            piece = fits[piece - 1]
        more = fits[rest]
        while more and chosen.get(more, 0) >= counts[more]:
            more = fits[more - 1]
        if not more:
            found[tuple(n for n, times in chosen.items() for _ in range(times))] = rest
        return rest == 0 and keep is not None

    fill(room, room, {})
    return sorted(found, key=lambda c: (found[c], len(c)))[:keep] or [()]


def pack_lengths(counts: np.ndarray, capacity: int, max_nodes: int | None = 3000, keep: int | None = 3,
                 max_steps: int | None = 400) -> list[Pattern]:
    """Patterns that hold all pieces, by bin completion with branch and bound.

    Each step completes the sequence of the longest piece left, and repeats that
    sequence while its pieces last.  A branch ends when its sequences and the
    bound for what is left reach the best solution so far.  The first descent
    takes the best fit each time, so there is a solution whenever the search
    stops: at the lower bound, or ``max_nodes`` steps after the first solution.
    ``keep`` and ``max_steps`` bound the fillings tried for a sequence.  With None for
    all three the search is complete: it takes exponential time, and no packing
    needs fewer sequences.
    """
    left = np.array(counts, dtype=np.int64)
    if not left.any():
        return []
    goal, best, best_used = least_sequences(left, capacity), None, None
    path: list[Pattern] = []
    used, nodes = 0, 0

    def choices() -> Iterator[Pattern]:
        longest = int(np.flatnonzero(left)[-1])
        left[longest] -= 1
        options = fillings(left, capacity - longest, keep, max_steps)
        left[longest] += 1
        for option in options:
            pieces = (longest, *option)
            most = min(int(left[n]) // k for n, k in Counter(pieces).items())
            yield from ((times, pieces) for times in ([most] if keep else range(most, 0, -1)))

    def take(pattern: Pattern, sign: int) -> None:
        nonlocal used
        used += sign * pattern[0]
        for n in pattern[1]:
            left[n] -= sign * pattern[0]

    open_nodes = [choices()]
    while open_nodes:
        pattern = next(open_nodes[-1], None)
        if pattern is None:
            open_nodes.pop()
            if path:
                take(path.pop(), -1)
            continue
        nodes += best is not None
        take(pattern, 1)
        if not left.any():
            if best is None or used < best_used:
                best, best_used = [*path, pattern], used
            take(pattern, -1)
        elif best is not None and used + least_sequences(left, capacity) >= best_used:
            take(pattern, -1)
        else:
            path.append(pattern)
            open_nodes.append(choices())
        if best is not None and (best_used <= goal or (max_nodes is not None and nodes > max_nodes)):
            break
    return best


def pack(pieces: DataFrame, capacity: int, key: list[str], **search: int | None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; the other columns stay.

    ``length`` (1 to ``capacity``) is a piece's size and ``key`` names columns that
    tell pieces apart.  Repeated rows are packed each.  Sequences have no gaps.
    ``pieces`` should be a written table; at most ``capacity`` counts are gathered.
    ``search`` holds the bounds of ``pack_lengths``.
    """
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # one row per distinct length
        counts[length] = n
    places, sequence, taken = [], 0, Counter()
    for times, lengths in pack_lengths(counts, capacity, **search):
        offset = 0
        for n in lengths:
            places.append((n, taken[n], sequence, offset))
            taken[n] += times
            offset += n
        sequence += times
    places.sort()
    lengths, ranks, sequences, offsets = np.array(places or [(0, 0, 0, 0)], dtype=np.int64).T
    order = (lengths << 48) + ranks

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(order, (length.to_numpy("int64") << 48) + rank.to_numpy("int64"), "right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + rank.to_numpy("int64") - ranks[at],
                             "offset": offsets[at]})

    ranked = running_sums(pieces.withColumns({"_draw": uniform(*key), "_one": F.lit(1)}),
                          "length", "_draw", "_one", "_rank", key)
    return (ranked.withColumn("_place", place("length", "_rank"))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Encode every whole text, append ``end_id``, and cut what is longer than a sequence.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids before it),
    ``length``, ``ids_crc32`` and ``ids`` (packed little-endian unsigned 32-bit).
    All pieces but a document's first are full.  A null text is empty: its one
    piece holds the end id alone.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(definition, True), np.uint32(end_id).tobytes()
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = encoder.encode(text.as_py()) + end
                n = len(ids) // 4
                first = (n - 1) % capacity + 1
                bounds = [0, *range(first, n + 1, capacity)]
                for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    part = ids[4 * a: 4 * b]
                    rows.append((doc_id.as_py(), i, a, b - a, zlib.crc32(part), part))
                size += n
                if size > 1 << 21:
                    yield pa.record_batch(list(zip(*rows)), schema=schema)
                    rows, size = [], 0
            if rows:
                yield pa.record_batch(list(zip(*rows)), schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 0, capacity: int = 2048,
                   **search: int | None) -> DataFrame:
    """Tokenize documents and place their pieces, ids included, in packed sequences; ``search`` as in ``pack``."""
    pieces = written(token_pieces(docs, tokenizer_path, end_id, capacity), "token-pieces", "zstd")
    return pack(pieces, capacity, ["doc_id", "piece", "ids_crc32"], **search)


def run_packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's pieces in packed sequences of 2048 tokens."""
    return pack_documents(read(spark, tables_dir, "documents"), vocabulary_file("byte_bpe_50k.json")).drop("ids")
