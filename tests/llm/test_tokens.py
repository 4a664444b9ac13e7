"""Token counts, token files and packing against direct encoding and exhaustive search."""

from __future__ import annotations

import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from custlens.llm.packing import least_sequences, pack_documents, pack_lengths
from custlens.llm.token_counts import PieceTrie, count_tokens
from custlens.llm.token_files import SequenceWriter, read_token_files, sequence_at, write_token_files
from custlens.session import fresh_path


def direct_ids(path, text, end):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_trie_finds_the_best_split():
    pieces = {"▁": -2.0, "a": -2.0, "b": -2.1, "ab": -3.0, "▁a": -2.5, "▁ab": -4.5, "ba": -3.5, "bab": -3.9}
    trie = PieceTrie(pieces, byte_score=-6.0, max_nodes=20)
    for word in ["ab", "abab", "aba", "bbb", "abé", "abab", "a"]:
        text, best = "▁" + word, (-1e9, 0)
        for n in range(len(text)):
            for cuts in combinations(range(1, len(text)), n):
                parts = [text[i:j] for i, j in zip([0, *cuts], [*cuts, len(text)])]
                score = [(pieces[p], -1) if p in pieces else (-6.0 * len(p.encode()), -len(p.encode())) if len(p) == 1
                         else (-1e9, 0) for p in parts]
                best = max(best, (round(sum(s for s, _ in score), 9), sum(t for _, t in score)))
        assert trie.insert(word) == -best[1], word


def test_counts_of_odd_texts(make_docs, odd_texts, vocabulary):
    rows = count_tokens(make_docs(odd_texts), vocabulary("piece_bpe_32k.model")).collect()
    assert sorted(r.doc_id for r in rows) == [i for i, _ in odd_texts]
    assert all((r.n_words, r.n_tokens) == (0, 0) for r in rows if r.doc_id < 4)
    assert all(r.n_tokens >= r.n_words > 0 for r in rows if r.doc_id >= 4)


def test_token_files_round_trip(spark, make_docs, odd_texts, vocabulary):
    path = vocabulary("word_bpe_49k.json")
    manifest = write_token_files(make_docs(odd_texts), fresh_path(spark, "ids"), path, end_id=1, keeps_spaces=False, length=16)
    rows = sorted(read_token_files(manifest).collect(), key=lambda r: r.start)
    start = 0
    for row, (doc_id, text) in zip(rows, odd_texts, strict=True):
        ids = direct_ids(path, text, 1)
        assert (row.doc_id, row.start, bytes(row.ids)) == (doc_id, start, ids.tobytes())
        start += len(ids)


def test_packed_pieces_hold_every_document(make_docs, odd_texts, vocabulary):
    path = vocabulary("byte_bpe_50k.json")
    rows = pack_documents(make_docs(odd_texts), path, capacity=64).collect()
    expected = {i: direct_ids(path, t, 0) for i, t in odd_texts}
    for row in rows:
        ids = expected[row.doc_id][row.start: row.start + row.length]
        assert bytes(row.ids) == ids.tobytes() and row.ids_crc32 == zlib.crc32(ids.tobytes())
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    for (s, o, n), (s2, o2, _) in zip(places, places[1:]):
        assert o2 == (o + n if s == s2 else 0) and o + n <= 64
    assert sum(r.length for r in rows) == sum(len(expected[i]) for i, _ in odd_texts)


def test_packing_reaches_the_bound():
    counts = np.bincount([6, 5, 5, 4, 4, 3, 3, 10, 9, 1], minlength=11)
    patterns = pack_lengths(counts, 10)
    used = np.bincount([n for times, lengths in patterns for n in lengths * times], minlength=11)
    assert (used == counts).all() and sum(t for t, _ in patterns) == least_sequences(counts, 10) == 5
    assert pack_lengths(np.zeros(11, int), 10) == []


def test_any_sequence_is_read_from_its_place(tmp_path):
    path, ids = str(tmp_path / "ids.arrow"), np.arange(1, 72, dtype="<u4")
    writer = SequenceWriter(path, length=8, wide=True, sequences_per_batch=3)
    writer.append(1, ids[:50])
    writer.append(2, ids[50:])
    writer.close()
    for i in (8, 0, 5, 3):
        tokens, mask = sequence_at(path, i)
        assert tokens[mask].tolist() == ids[8 * i: 8 * i + 8].tolist() and len(tokens) == 8
        assert not tokens.flags.owndata  # a view of the file
    for i in (9, 400, -1):
        with pytest.raises(IndexError):
            sequence_at(path, i)


def fewest(pieces, capacity):
    """The fewest sequences that hold all pieces, by trying every place for each."""
    best = len(pieces)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(pieces):
            best = len(rooms)
            return
        for room in set(rooms):
            if pieces[i] <= room:
                rest = list(rooms)
                rest.remove(room)
                place(i + 1, [*rest, room - pieces[i]])
        place(i + 1, [*rooms, capacity - pieces[i]])

    place(0, [])
    return best


def test_a_full_search_needs_the_fewest_sequences():
    rng = np.random.default_rng(8)
    for _ in range(60):
        pieces = sorted(rng.integers(2, 14, 9).tolist(), reverse=True)
        found = pack_lengths(np.bincount(pieces, minlength=21), 20, max_nodes=None, keep=None, max_steps=None)
        assert sum(times for times, _ in found) == fewest(pieces, 20)
        assert sorted((n for times, lengths in found for n in lengths * times), reverse=True) == pieces


def test_packing_searches_on_after_the_first_solution():
    counts = np.bincount([3, 5, 5, 5, 6, 7, 12, 12, 18, 20, 23, 24, 27, 29], minlength=41)
    assert sum(t for t, _ in pack_lengths(counts, 40, max_nodes=6)) == least_sequences(counts, 40) == 5


def test_packing_takes_thousands_of_equal_pieces(spark, make_docs, vocabulary):
    counts = np.zeros(2049, int)
    counts[[1, 2, 700, 1500]] = 5000, 3000, 3, 2
    patterns = pack_lengths(counts, 2048)
    used = sum(times * np.bincount(lengths, minlength=2049) for times, lengths in patterns)
    assert (used == counts).all() and sum(t for t, _ in patterns) == least_sequences(counts, 2048)
    docs = make_docs([(1, "one word")]).select("doc_id", "text").unionByName(
        spark.range(2, 5002).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("text")))
    rows = pack_documents(docs, vocabulary("byte_bpe_50k.json")).collect()
    assert len(rows) == 5001 and len({r.sequence_id for r in rows}) == 3
    assert len({(r.sequence_id, r.offset) for r in rows}) == 5001


def test_empty_table(spark, make_docs, vocabulary):
    none = make_docs([(1, "a")]).where(F.lit(False))
    manifest = write_token_files(none, fresh_path(spark, "ids"), vocabulary("word_bpe_49k.json"), 1, False)
    assert read_token_files(manifest).count() == 0
    assert pack_documents(none, vocabulary("byte_bpe_50k.json")).count() == 0
