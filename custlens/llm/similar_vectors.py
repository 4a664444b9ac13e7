"""Find near-duplicate vectors with an inverted index and product-quantised residuals.

K-means centres divide the vectors into lists.  A vector is stored as its list and,
for each part of what remains after subtracting the centre, the number of the
nearest code word.  A query looks into its own list and those whose border is near,
sums table entries to bound its distance to every member, and takes the exact
cosine of those that may be close enough.  The error of each code is known, so the
bound never rules out a true link; only a list that was not looked into can.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.llm.common import read, uniform, written
from custlens.llm.components import connected_components

BLOCK = 1000  # vectors of a list, or queries to it, that meet in one task
LISTS = 1 << 12  # most lists for vectors of one length; a list's number is length * LISTS + its place


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centres.T - (centres ** 2).sum(axis=1) / 2, axis=1)


def k_means(points: np.ndarray, k: int, rounds: int = 12, seed: int = 0) -> np.ndarray:
    """Centres of ``k`` groups, or of all distinct points if these are fewer; empty groups keep theirs."""
    distinct = np.unique(points, axis=0)
    centres = distinct[np.random.default_rng(seed).permutation(len(distinct))[:k]]
    for _ in range(rounds):
        group = nearest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, group, points)
        counts = np.bincount(group, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


@dataclass
class VectorIndex:
    """List centres, and code words per part of the residual."""

    centres: np.ndarray
    words: list[np.ndarray]
    parts: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, parts: int = 8) -> VectorIndex:
        centres = k_means(sample, lists)
        rest = sample - centres[nearest(sample, centres)]
        split = np.array_split(np.arange(sample.shape[1]), min(parts, sample.shape[1]))
        return cls(centres, [k_means(rest[:, p], 256, rounds=6) for p in split], split)

    def encode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and the length of the coding error of each point."""
        group = nearest(points, self.centres)
        rest = points - self.centres[group]
        codes = np.column_stack([nearest(rest[:, p], w) for p, w in zip(self.parts, self.words)])
        coded = np.concatenate([w[codes[:, i]] for i, w in enumerate(self.words)], axis=1)
        return group, codes.astype(np.uint8), np.sqrt(((rest - coded) ** 2).sum(axis=1))

    def probes(self, points: np.ndarray, group: np.ndarray, reach: float) -> list[np.ndarray]:
        """The lists whose border with the point's own is at most ``reach`` away."""
        squares = (self.centres ** 2).sum(axis=1)
        apart = np.sqrt(np.maximum(squares[:, None] + squares - 2 * self.centres @ self.centres.T, 0))
        far = squares - 2 * points @ self.centres.T
        border = far - far[np.arange(len(points)), group][:, None]
        return [np.flatnonzero(near) for near in border <= 2 * reach * apart[group] + 1e-9]

    def distances(self, queries: np.ndarray, group: int, codes: np.ndarray) -> np.ndarray:
        """From each query to each coded member of a list, by summed table entries."""
        rest, total = queries - self.centres[group], np.zeros((len(queries), len(codes)))
        for i, (part, words) in enumerate(zip(self.parts, self.words)):
            table = ((rest[:, part, None] - words.T[None]) ** 2).sum(axis=1)
            total += table[:, codes[:, i]]
        return np.sqrt(total)


def close_pairs(index: VectorIndex, group: int, queries: np.ndarray, members: np.ndarray,
                codes: np.ndarray, errors: np.ndarray, cosine: float) -> np.ndarray:
    """Which queries and members of a list have at least this cosine (a matrix)."""
    limit = np.sqrt(max(0.0, 2 - 2 * cosine)) + errors + 1e-6
    linked = np.zeros((len(queries), len(members)), bool)
    for start in range(0, len(queries), 200):
        part = queries[start: start + 200]
        q, m = np.nonzero(index.distances(part, group, codes) <= limit)
        linked[start + q, m] = np.einsum("ij,ij->i", part[q], members[m]) >= cosine
    return linked


def sample_sizes(counts: dict[int, int], total: int) -> dict[int, int]:
    """How many vectors of each length to sample: all of rare lengths, equal shares of ``total`` for others."""
    sizes = {}
    for i, length in enumerate(sorted(counts, key=lambda n: (counts[n], n))):
        sizes[length] = min(counts[length], (total - sum(sizes.values())) // (len(counts) - i))
    return sizes


def _group_links(indexes: dict[int, VectorIndex], cosine: float, rows: pd.DataFrame) -> pd.DataFrame:
    """Per vector with links in this block: a vector of its component, and how many rows it links to."""
    asks = rows[rows["asks"]]
    has = rows[~rows["asks"]]
    if not len(asks) or not len(has):
        return pd.DataFrame({"a": [], "b": [], "n": []}, dtype="int64")
    q_id, m_id = asks["id"].to_numpy(), has["id"].to_numpy()
    length, group = divmod(int(rows["list"].iloc[0]), LISTS)
    linked = close_pairs(indexes[length], group, unit_rows(np.stack(asks["vector"])), unit_rows(np.stack(has["vector"])),
                         np.stack([np.frombuffer(c, np.uint8) for c in has["codes"]]), has["error"].to_numpy(), cosine)
    linked &= q_id[:, None] != m_id
    n = linked @ has["copies"].to_numpy()
    homes, home = np.unique(asks["home"].to_numpy(), return_inverse=True)
    answers = np.stack([np.isin(homes, probes) for probes in has["probes"]])  # members that look into a query's list too
    m_n = (linked & ~answers[:, home].T).T @ asks["copies"].to_numpy()
    top = np.iinfo(np.int64).max
    q_root, m_root = q_id.copy(), m_id.copy()
    while True:  # spread the least id along links
        m_new = np.minimum(m_root, np.where(linked, q_root[:, None], top).min(axis=0))
        q_new = np.minimum(q_root, np.where(linked, m_new, top).min(axis=1))
        if (m_new == m_root).all() and (q_new == q_root).all():
            break
        q_root, m_root = q_new, m_new
    q_any, m_any = linked.any(axis=1), linked.any(axis=0)
    return pd.DataFrame({"a": np.concatenate([q_id[q_any], m_id[m_any]]), "b": np.concatenate([q_root[q_any], m_root[m_any]]),
                         "n": np.concatenate([n[q_any], m_n[m_any]])})


def similar_vectors(vectors: DataFrame, cosine: float = 0.95, sample_rows: int = 20_000) -> DataFrame:
    """Link the rows of ``vectors`` (``vec_id``, ``embedding``) that have at least this cosine.

    Returns per row ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (least ``vec_id`` reachable) and ``kept`` (true for that one).
    Vectors that are null or zero, or hold null or non-finite numbers, link with
    nothing, and others only with vectors of their length.  Equal vectors are compared
    once.  Each length has its index, which holds all its vectors; together they are
    fitted on about ``sample_rows`` vectors.  Of two linked vectors in different lists,
    one is at most half their distance from the border, so each looks that far and a
    link that only one end finds counts for both.
    """
    reach = max(0.0, 2 - 2 * cosine) ** 0.5 / 2 + 1e-6
    numbers = F.col("embedding").cast("array<double>")
    sound = (F.size("embedding") > 0) & F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(sound & F.exists(numbers, lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    classes = written(rows.where(sound).groupBy(F.col("embedding").alias("vector"))
                      .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vector-classes")
    size = F.size("vector")
    counts = {r.length: r["count"] for r in classes.groupBy(size.alias("length")).count().collect()}  # one row per length
    own = rows.where(sound).join(classes.select("id", F.col("vector").alias("embedding"), "copies"), "embedding").select("vec_id", "id", "copies")
    if not counts:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    share = F.create_map(*[F.lit(x) for length, n in sample_sizes(counts, sample_rows).items() for x in (length, n / counts[length])])
    samples = {length: [] for length in counts}
    for (vector,) in classes.where(uniform("id") < F.element_at(share, size)).select("vector").collect():
        samples[len(vector)].append(vector)
    indexes = {length: VectorIndex.fit(unit_rows(np.array(found or [[1.0] * length])), lists=min(LISTS, int(counts[length] ** 0.5) + 1))
               for length, found in samples.items()}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                part, index = batch.filter(pa.array(lengths == length)), indexes[length]
                points = unit_rows(part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1))
                group, codes, errors = index.encode(points)
                probes = [length * LISTS + near for near in index.probes(points, group, reach)]
                yield pa.record_batch([*part.columns, pa.array(length * LISTS + group, pa.int64()), pa.array([c.tobytes() for c in codes], pa.binary()),
                                       pa.array(errors), pa.array(probes, pa.list_(pa.int64()))],
                                      [*part.schema.names, "list", "codes", "error", "probes"])

    coded = written(classes.select("id", F.col("vector").cast("array<float>"), "copies").mapInArrow(
        encode, "id long, vector array<float>, copies long, list long, codes binary, error double, probes array<long>"), "coded-vectors")
    asking = coded.withColumn("home", F.col("list")).withColumn("list", F.explode("probes"))
    blocks = lambda df, name: df.groupBy("list").agg((F.floor((F.count("*") - 1) / BLOCK) + 1).cast("int").alias(name))
    sizes = written(blocks(coded, "held").join(blocks(asking, "asked"), "list"), "list-sizes")  # one row per list
    shared = ["id", "vector", "copies", "list", "codes", "error", "probes", "home"]
    block = lambda n: F.pmod(F.hash("id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    has = coded.withColumn("home", F.col("list")).join(sizes, "list").select(*shared, F.lit(False).alias("asks"), block("held").alias("i"), every("asked").alias("j"))
    asks = (asking.withColumns({"codes": F.lit(None).cast("binary"), "probes": F.lit(None).cast("array<long>")}).join(sizes, "list")
            .select(*shared, F.lit(True).alias("asks"), every("held").alias("i"), block("asked").alias("j")))
    found = written(has.unionByName(asks).groupBy("list", "i", "j").applyInPandas(
        lambda rows: _group_links(indexes, cosine, rows), "a long, b long, n long"), "vector-links")
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("_links"))
    groups = connected_components(found.select("a", "b"))
    named = own.join(links, "id", "left").join(groups, "id", "left").select(
        "vec_id", (F.col("copies") - 1 + F.coalesce("_links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    alone = rows.join(own.select("vec_id"), "vec_id", "left_anti").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return named.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def run_similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at cosine 0.95."""
    return similar_vectors(read(spark, tables_dir, "embeddings"))
