"""Write a corpus as token ids in Arrow files and read documents back from them.

A file is one long run of ids cut into sequences of equal length.  Each record
batch holds ``tokens`` and ``mask`` as fixed-size lists, so sequence ``i`` lies at
a known place and a memory-mapped file gives it without a copy.  ``documents``
lists, per sequence, the documents that start in it and where.  Only the last
sequence of a file is padded; its mask is false there.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from custlens.llm.common import read, vocabulary_file, written
from custlens.llm.tokens import text_encoder
from custlens.session import fresh_path

_MANIFEST = "part int, path string, n_tokens long"
_STARTS = pa.list_(pa.struct([("doc_id", pa.int64()), ("at", pa.int32())]))


class SequenceWriter:
    """Appends documents to one Arrow file, a batch of full sequences at a time."""

    def __init__(self, path: str, length: int, wide: bool, sequences_per_batch: int = 256):
        self._length, self._rows = length, sequences_per_batch
        self._dtype = np.dtype("<u4" if wide else "<u2")
        kind = pa.uint32() if wide else pa.uint16()
        self._schema = pa.schema([("tokens", pa.list_(kind, length)),
                                  ("mask", pa.list_(pa.bool_(), length)), ("documents", _STARTS)])
        system, name = fs.FileSystem.from_uri(path)
        self._sink = system.open_output_stream(name)
        self._writer = pa.ipc.new_file(self._sink, self._schema)
        self._ids = np.zeros(length * sequences_per_batch, self._dtype)
        self._used, self.n_tokens = 0, 0
        self._starts: list[list[dict]] = [[] for _ in range(sequences_per_batch)]

    def append(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Add a document of at least one id."""
        self._starts[self._used // self._length].append(
            {"doc_id": doc_id, "at": self._used % self._length})
        self.n_tokens += len(ids)
        while len(ids):
            part = ids[: len(self._ids) - self._used]
            self._ids[self._used: self._used + len(part)] = part
            self._used += len(part)
            ids = ids[len(part):]
            if self._used == len(self._ids):
                self._flush()

    def _flush(self) -> None:
        rows = -(-self._used // self._length)
        places = rows * self._length
        self._ids[self._used: places] = 0
        mask = pa.array(np.arange(places) < self._used)
        tokens = pa.array(self._ids[:places])
        self._writer.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(tokens, self._length),
             pa.FixedSizeListArray.from_arrays(mask, self._length),
             pa.array(self._starts[:rows], _STARTS)], schema=self._schema))
        self._used = 0
        self._starts = [[] for _ in range(self._rows)]

    def close(self) -> None:
        if self._used:
            self._flush()
        self._writer.close()
        self._sink.close()


def documents_in(path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """The documents of one file in order, with their ids; one batch in memory at a time."""
    system, name = fs.FileSystem.from_uri(path)
    local = isinstance(system, fs.LocalFileSystem)
    with (pa.memory_map(name) if local else system.open_input_file(name)) as source:
        reader = pa.ipc.open_file(source)
        doc_id, parts = None, []
        for i in range(reader.num_record_batches):
            batch = reader.get_batch(i)
            tokens = batch.column("tokens")
            length = tokens.type.list_size
            ids = tokens.flatten().to_numpy()
            if i == reader.num_record_batches - 1:  # only a file's last sequence has padding
                ids = ids[: batch.column("mask").flatten().true_count]
            at = 0
            for row, starts in enumerate(batch.column("documents").to_pylist()):
                for start in starts:
                    here = row * length + start["at"]
                    parts.append(ids[at:here])
                    if sum(map(len, parts)):
                        yield doc_id, np.concatenate(parts)
                    doc_id, parts, at = start["doc_id"], [], here
            parts.append(ids[at:].copy())
        if parts:
            yield doc_id, np.concatenate(parts)


def sequence_at(path: str, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of one sequence of a file (from 0), read from its place without those before it.

    All batches but a file's last hold as many sequences as the first.  On a local
    file system the arrays are views of the mapped file, not copies.
    """
    system, name = fs.FileSystem.from_uri(path)
    source = pa.memory_map(name) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(name)
    reader = pa.ipc.open_file(source)
    batch_number, row = divmod(number, reader.get_batch(0).num_rows)
    if number < 0 or batch_number >= reader.num_record_batches or row >= reader.get_batch(batch_number).num_rows:
        raise IndexError(f"{path} has no sequence {number}")
    batch = reader.get_batch(batch_number)
    tokens, mask = (batch.column(c)[row].values for c in ("tokens", "mask"))
    return tokens.to_numpy(), mask.to_numpy(zero_copy_only=False)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                      keeps_spaces: bool, length: int = 2048) -> DataFrame:
    """Encode every whole text, append ``end_id`` and write the ids in ascending ``doc_id`` order.

    Returns the manifest: one row per file with ``part`` (its place in the
    order), ``path`` and ``n_tokens``.  A repeated task writes a new file, and
    only files of tasks that succeeded are listed.  Null texts count as empty;
    a null ``doc_id`` comes first; an empty table gives an empty manifest.
    ``folder`` must be one that all executors share.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    system, name = fs.FileSystem.from_uri(folder)
    system.create_dir(name)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out = text_encoder(definition, keeps_spaces), None
        path = f"{folder}/{uuid.uuid4().hex}.arrow"
        wide = encoder.vocabulary_size > 1 << 16
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                out = out or SequenceWriter(path, length, wide)
                ids = np.frombuffer(encoder.encode(text.as_py()), "<u4")
                out.append(doc_id.as_py(), np.append(ids, np.uint32(end_id)))
        if out:
            out.close()
            yield pa.record_batch(
                [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([path]),
                 pa.array([out.n_tokens])], ["part", "path", "n_tokens"])

    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id"))
    return written(ordered.mapInArrow(write, _MANIFEST), "token-files")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Documents of the listed files: ``doc_id``, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before this one; ``ids`` are packed
    little-endian unsigned 32-bit integers.  Files are read side by side.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                start, rows, size = file["start"], [], 0
                for doc_id, ids in documents_in(file["path"]):
                    rows.append((doc_id, start, ids.astype("<u4").tobytes()))
                    start += len(ids)
                    size += len(ids)
                    if size > 1 << 21:
                        yield _batch(rows)
                        rows, size = [], 0
                yield _batch(rows)

    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    files = manifest.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    return (files.repartition(max(1, manifest.count()))
            .mapInArrow(documents, "doc_id long, start long, ids binary"))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    doc_id, start, ids = zip(*rows) if rows else ((), (), ())
    return pa.record_batch([pa.array(doc_id, pa.int64()), pa.array(start, pa.int64()),
                            pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])


def run_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and give each one's place and checksum."""
    manifest = write_token_files(read(spark, tables_dir, "documents"), fresh_path(spark, "token-ids"),
                                 vocabulary_file("word_bpe_49k.json"), end_id=1, keeps_spaces=False)
    return read_token_files(manifest).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
