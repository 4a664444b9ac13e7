"""Find near-duplicate texts: MinHash bands, signature check, exact check, components.

A text is the set of its shingles (runs of consecutive words, A-Z in lower case).
Texts with equal sets are one class from the start.  Classes that share a band of
hash minima are candidates; the share of equal minima rules most false ones out,
and the full sets decide.  Groups of any size stay cheap, because a bucket's members
are first compared with one of them, and further only across groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custlens.llm.common import read, written
from custlens.llm.components import connected_components

BANDS, ROWS = 24, 6
#: Equal minima that a pair needs to reach the exact check: over six standard
#: deviations below what a pair at the lowest threshold (0.8) is expected to have.
LEAST_EQUAL = 84
FILTER_BITS = 1 << 27
#: Word hashes that a Python worker remembers; more save little time, and cost memory in every worker.
MOST_WORDS = 50_000


class _WordHashes(dict):
    """64-bit hashes of words; starts anew when it is full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MOST_WORDS:
            self.clear()
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


_hashes = _WordHashes()
_random = np.random.default_rng(20240501)
_FACTORS = _random.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64)
_PLACES = _random.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles.

    A text with fewer words than a shingle is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # ASCII rules for both
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), len(words))] if words else [], np.uint64)
    hashes = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    n = len(words) - size + 1
    total = hashes[:n] * _PLACES[0]
    for i in range(1, size):
        total += hashes[i: i + n] * _PLACES[i]
    return np.unique(total)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each universal hash function over a set."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 2048):
        least = np.minimum(least, (shingles[i: i + 2048, None] * _FACTORS + _SHIFTS).min(axis=0))
    return (least >> np.uint64(32)).astype(np.uint32)


def _slot(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))


def id_filter(ids: DataFrame) -> np.ndarray:
    """A bit map of fixed size (16 MB) in which the slot of every ``id`` is set."""
    place = _slot("id") + 1
    rows = ids.groupBy(F.bitmap_bucket_number(place).alias("n")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()  # 4 KB for each 32,768 slots
    bits = np.zeros((FILTER_BITS >> 15, 4096), np.uint8)
    for row in rows:
        bits[row["n"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _texts(docs: DataFrame, make: Callable, schema: str, only: np.ndarray | None = None) -> DataFrame:
    """Apply ``make`` to ids and texts; with ``only``, to those whose id is in that filter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if only is not None:
                slot = batch.column("slot").to_numpy()
                batch = batch.filter(pa.array((only[slot >> 3] >> (slot & 7) & 1).astype(bool)))
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                yield make(part.column("doc_id"), [t.as_py() for t in part.column("text")])
    return docs.select(F.col("doc_id").cast("long"), "text").withColumn("slot", _slot("doc_id")).mapInArrow(run, schema)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``print`` (equal for equal sets), ``minima`` and ``bands``."""
    def make(doc_ids: pa.Array, texts: list) -> pa.RecordBatch:
        rows = []
        for text in texts:
            shingles = shingle_set(text, size)
            least = signature(shingles)
            keys = (least.reshape(BANDS, ROWS).astype(np.uint64) * _PLACES[:ROWS]).sum(axis=1)
            keys += np.arange(BANDS, dtype=np.uint64) * _PLACES[ROWS]
            rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), least.tobytes(),
                         keys.view(np.int64)))
        n, prints, minima, bands = zip(*rows)
        return pa.record_batch([doc_ids, pa.array(n, pa.int64()), pa.array(prints, pa.binary()),
                                pa.array(minima, pa.binary()), pa.array(list(bands), pa.list_(pa.int64()))],
                               ["doc_id", "n_shingles", "print", "minima", "bands"])
    return _texts(docs, make, "doc_id long, n_shingles long, print binary, minima binary, bands array<long>")


@F.pandas_udf(T.IntegerType())
def _equal_minima(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([int((np.frombuffer(x, np.uint32) == np.frombuffer(y, np.uint32)).sum())
                      for x, y in zip(a, b)], dtype="int32")


def _sides(pairs: DataFrame, values: DataFrame, name: str) -> DataFrame:
    """Add the value ``name`` of both ends of each pair, as ``a_<name>`` and ``b_<name>``."""
    for end in ("a", "b"):
        pairs = pairs.join(values.select(F.col("id").alias(end), F.col(name).alias(f"{end}_{name}")), end)
    return pairs


def class_sets(ids: DataFrame, classes: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """The whole shingle sets of the classes in ``ids``, from the texts that stand for them.

    A filter on ids drops most other texts where they are read, so that texts are never
    shuffled; the join removes the few that it lets through.
    """
    def make(doc_ids: pa.Array, texts: list) -> pa.RecordBatch:
        sets = [shingle_set(text, size) for text in texts]
        prints = pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary())
        return pa.record_batch([doc_ids, prints, pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                               ["doc_id", "print", "shingles"])

    ids = written(ids.select("id").distinct(), "wanted-classes")
    sets = _texts(docs, make, "doc_id long, print binary, shingles array<long>", id_filter(ids))
    wanted = classes.select("id", "print").join(ids, "id", "left_semi")
    return written(sets.withColumnRenamed("doc_id", "id").join(wanted, ["id", "print"], "left_semi")
                   .dropDuplicates(["id"]).select("id", "shingles"), "shingle-sets")


def confirmed(pairs: DataFrame, classes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of classes that share at least ``percent`` of their shingles."""
    likely = written(_sides(pairs, classes, "minima").where(_equal_minima("a_minima", "b_minima") >= LEAST_EQUAL)
                     .select("a", "b"), "likely-pairs")
    ends = likely.select(F.col("a").alias("id")).unionByName(likely.select(F.col("b").alias("id")))
    common = F.size(F.array_intersect("a_shingles", "b_shingles"))
    return (_sides(likely, class_sets(ends, classes, docs, size), "shingles")
            .select("a", "b", (F.size("a_shingles") + F.size("b_shingles")).alias("both"), common.alias("common"))
            .where(100 * F.col("common") >= percent * (F.col("both") - F.col("common"))).select("a", "b"))


def _own_shingles(sets: DataFrame) -> DataFrame:
    """``id``, ``n`` (set size) and ``own``: how many of its shingles no other of these sets has."""
    single = (sets.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle")
              .agg(F.count("*").alias("sets"), F.min("id").alias("id")).where("sets = 1"))
    return (sets.select("id", F.size("shingles").alias("n"))
            .join(single.groupBy("id").agg(F.count("*").alias("own")), "id", "left").na.fill(0, ["own"]))


def _unsettled(members: DataFrame) -> DataFrame:
    """The buckets that hold more than one group; of buckets with equal members only one."""
    buckets = (members.groupBy("bucket")
               .agg(F.min("component").alias("_first"), F.max("component").alias("_last"),
                    F.count("*").alias("_n"), F.bit_xor(F.xxhash64("id")).alias("_members"))
               .where("_first < _last").groupBy("_n", "_members").agg(F.min("bucket").alias("bucket")))
    return members.join(buckets.select("bucket"), "bucket")


def _blocks(members: DataFrame) -> DataFrame:
    """Spread each bucket's comparisons: one row per member and pair of blocks it belongs to.

    Members outside the group of the bucket's least member meet each other and all
    of that group; the group's own members need not meet.  A block has about 500
    members or 250,000 shingles, so no task holds a whole large bucket.
    """
    n = (F.floor(F.sum("n") / 250_000 + F.count("*") / 500) + 1).cast("int")
    main = members.groupBy("bucket").agg(F.min(F.struct("id", "component")).getField("component").alias("main"))
    sided = members.join(main, "bucket").withColumn("outside", F.col("component") != F.col("main"))
    counts = sided.groupBy("bucket", "outside").agg(n.alias("blocks"))
    inner, outer = (counts.where(F.col("outside") == side).select("bucket", F.col("blocks").alias(name))
                    for side, name in ((False, "inner_blocks"), (True, "outer_blocks")))
    own = F.pmod(F.hash("id"), F.when(F.col("outside"), F.col("outer_blocks")).otherwise(F.col("inner_blocks")))
    pair = lambda i, j: F.struct(i.alias("i"), j.alias("j"))
    outer_ids = F.sequence(F.lit(0), F.col("outer_blocks") - 1)
    meets = F.when(F.col("outside"), F.concat(
        F.transform(outer_ids, lambda o: pair(F.least(o, "own"), F.greatest(o, "own"))),
        F.transform(F.sequence(F.lit(1), "inner_blocks"), lambda o: pair(F.col("own"), -o)),
    )).otherwise(F.transform(outer_ids, lambda o: pair(o, -F.col("own") - 1)))
    return (sided.join(inner, "bucket").join(outer, "bucket").withColumn("own", own)
            .select("bucket", "id", "component", F.explode(meets).alias("pair"))
            .select("bucket", "pair.i", "pair.j", "id", "component"))


def links_across(ids: np.ndarray, groups: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple]:
    """Links between members of different groups: enough of them to join all that are linked."""
    shingles, which = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = np.bincount(which, minlength=len(shingles)) > 1
    column = np.where(shared, np.cumsum(shared) - 1, -1)[which]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        inside = (column >= start) & (column < start + 4096)
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[inside], column[inside] - start] = 1
        common += has @ has.T
    size = np.array([len(s) for s in sets])
    linked = 100 * common >= percent * (size[:, None] + size - common)
    groups, found = groups.copy(), []
    for a, b in np.argwhere(np.triu(linked & (groups[:, None] != groups), 1)):
        if groups[a] != groups[b]:
            groups[groups == groups[b]] = groups[a]
            found.append((ids[a], ids[b]))
    return found


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group texts that share at least ``percent`` (80 or more) of the ``size``-word shingles of both.

    Returns one row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``n_shingles``, ``component_id`` (least ``doc_id`` reachable by links) and
    ``kept`` (true for that one).  Texts without words, null ones included, link
    with nothing.  A pair right at 80 percent is missed about once in 1,500, one at
    85 percent once in 80,000, unless other links join the two.
    """
    table = written(signatures(docs, size), "signatures")
    classes = written(
        table.where("n_shingles > 0 and doc_id is not null").groupBy("print")
        .agg(F.min("doc_id").alias("id"), F.first("minima").alias("minima"), F.first("bands").alias("bands")),
        "text-classes")
    buckets = classes.select("id", F.explode("bands").alias("bucket"))
    shared = written(buckets.join(buckets.groupBy("bucket").agg(F.min("id").alias("least"), F.max("id").alias("most"))
                                  .where("least < most"), "bucket"), "buckets")
    stars = shared.where("id <> least").select(F.col("least").alias("a"), F.col("id").alias("b")).distinct()
    links = written(confirmed(stars, classes, docs, size, percent), "links")
    groups = connected_components(links)

    # A bucket whose members are all in one group is settled.  In the others, a text of
    # which too much occurs nowhere else there can have no link.  What remains outside
    # the group of a bucket's least member is compared with the whole bucket.
    named = shared.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    open_buckets = written(_unsettled(named), "open-buckets")
    sets = class_sets(open_buckets, classes, docs, size)
    own = _own_shingles(sets)
    linkable = own.where(100 * (F.col("n") - F.col("own")) >= percent * F.col("n")).select("id", "n")
    members = written(_unsettled(open_buckets.join(linkable, "id")), "open-buckets")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = links_across(rows["id"].to_numpy(), rows["component"].to_numpy(), list(rows["shingles"]), percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    further = written(_blocks(members).join(sets, "id").groupBy("bucket", "i", "j")
                      .applyInPandas(compare, "a long, b long").distinct(), "links")
    groups = connected_components(links.unionByName(further))

    of_print = (classes.join(groups, "id", "left")
                .select("print", F.coalesce("component", "id").alias("_component")))
    return (table.select("doc_id", "n_shingles", "print").join(of_print, "print", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("_component")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 85 percent of three-word shingles in common."""
    return near_duplicates(read(spark, tables_dir, "documents"), size=3, percent=85)
