"""Packing in tiers: every id in exactly one place, no padding, few cuts, even steps."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from custlens.llm.length_tiers import PartPool, pack_in_tiers


def test_windows_are_full_and_documents_mostly_whole():
    rng = random.Random(4)
    lengths = [int(rng.lognormvariate(5.5, 1)) % 1023 + 1 for _ in range(5000)]
    pool = PartPool((1024, 512, 256, 128))
    for i, n in enumerate(lengths):
        pool.put((i, 0, n))
    windows = list(pool.windows(100_000)) + list(pool.windows(0))
    sizes = [sum(n for _, _, n in parts) for parts in windows]
    assert all(s & (s - 1) == 0 and s <= 1024 for s in sizes) and sum(s < 128 for s in sizes) <= 7
    places = defaultdict(list)
    for doc, start, n in (part for parts in windows for part in parts):
        places[doc].append((start, n))
    for i, n in enumerate(lengths):
        ends = [0, *(start + size for start, size in sorted(places[i]))]
        assert [start for start, _ in sorted(places[i])] == ends[:-1] and ends[-1] == n
    assert sum(len(p) > 1 for p in places.values()) < 0.03 * len(lengths)


def test_thousands_of_tiny_documents():
    pool = PartPool((64, 32))
    for i in range(5001):
        pool.put((i, 0, 1 + (i == 0)))
    assert Counter(sum(n for _, _, n in parts) for parts in pool.windows(0)) == Counter({32: 156, 8: 1, 2: 1})


def test_every_id_has_one_place(make_docs, odd_texts, vocabulary):
    path = vocabulary("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    docs = odd_texts + [(None, "no id"), (20, "word " * 63), (21, "word " * 64)]
    rows = pack_in_tiers(make_docs(docs).repartition(2), path, tiers=(64, 32), step_tokens=640, waiting_tokens=5000).collect()
    found, windows, steps = defaultdict(list), defaultdict(list), Counter()
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.length > 0
        found[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        windows[r.sequence_id].append((r.offset, r.length, r.window))
        steps[r.step] += r.length
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        copies = sum(i == doc_id for i, _ in docs)
        parts = sorted(found[doc_id])
        assert sorted(x for _, part, _ in parts for x in part) == sorted(ids * copies)
        assert all(part == ids[start: start + len(part)] and n == len(ids) for start, part, n in parts)
    for parts in windows.values():
        offset = 0
        for at, n, window in sorted(parts):
            assert at == offset
            offset += n
        assert offset == window and window & (window - 1) == 0 and window <= 64
    assert max(steps.values()) < 2 * 640 + 64


def test_no_documents(make_docs, vocabulary):
    assert pack_in_tiers(make_docs([(1, "a")]).where(F.lit(False)), vocabulary("byte_bpe_50k.json")).count() == 0
