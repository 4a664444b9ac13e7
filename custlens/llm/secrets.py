"""Find secrets in texts: known forms by pattern, other keys by how random they look.

A generated key uses its alphabet evenly and without order; names, numbers and
words do not.  Every long run of letters and digits is taken for a draw from the
alphabet of its likely encoding, and three tests ask whether it is one:

* chi-squared: is each character about equally frequent?
* runs: do characters of the lower and the upper half of the alphabet alternate often enough?
* serial correlation: does a character tell nothing about the next?

Runs for which the tests reject randomness are ordinary text.  Long runs give the
tests more power than short ones, so the false-discovery rate is held for each
class of length on its own, over the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from custlens.llm.common import read, written
from custlens.llm.expressions import let, matches, running

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# A run in one encoding; where it mixes both kinds of base64, as keys in paths do, what lies between slashes.
CANDIDATE = (r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/]{20,}+|[A-Za-z0-9_-]{20,}+)(?![A-Za-z0-9+/_-])={0,2}"
             r"|(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+={0,2}")
PART = r"[A-Za-z0-9+]{20,}={0,2}"  # what lies between slashes, dashes and underscores
KINDS = ["assign", "access", "hex", "random"]

#: Alphabets by encoding, from small to large; a run belongs to the first that has all its characters.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "234567ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base64": "+/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64url": "-0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz",
}


def upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z``, to about 0.0002."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), 1.5976 * z + 0.070566 * F.pow(z, F.lit(3)))))


def randomness(value: Column, alphabet: str) -> Column:
    """How surely a string is no even and unordered draw from ``alphabet``: a small p-value.

    Each test gives a standard normal value under randomness; their sum over the
    root of three is one as well.
    """
    size = float(len(alphabet))
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(alphabet), c).cast("double") - 1)

    def battery(x: Column) -> Column:
        n = F.size(x).cast("double")
        counts = F.transform(F.array_distinct(x), lambda c: F.size(F.filter(x, lambda y: y == c)).cast("double"))
        squares = F.aggregate(counts, F.lit(0.0), lambda total, c: total + c * c)
        chi = squares * size / n - n
        # Wilson and Hilferty: the cube root of chi-squared over its freedom is nearly normal.
        spread = 2 / (9 * (size - 1))
        uneven = (F.cbrt(chi / (size - 1)) - (1 - spread)) / spread ** 0.5
        pairs = F.arrays_zip(F.slice(x, F.lit(1), F.size(x) - 1).alias("a"), F.slice(x, F.lit(2), F.size(x) - 1).alias("b"))
        middle = (size - 1) / 2
        changes = F.size(F.filter(pairs, lambda p: (p["a"] > middle) != (p["b"] > middle)))
        few_runs = ((n - 1) / 2 - changes) / (F.sqrt(n - 1) / 2)
        products = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + (p["a"] - middle) * (p["b"] - middle))
        correlated = products / (F.sqrt(n - 1) * ((size * size - 1) / 12))
        # Letters of one case are a long word rather than a key; how unlikely a draw without digits is tells them apart.
        digits = sum(map(str.isdigit, alphabet)) / size
        word = F.lit(size < 64) & ~value.rlike("[0-9]")
        missing = F.when(word, F.sqrt(n * digits / (1 - digits))).otherwise(0.0)
        return upper_tail((uneven + few_runs + correlated + missing) / F.when(word, 2.0).otherwise(3 ** 0.5))

    return let(codes, battery)


def candidate_keys(text: Column) -> Column:
    """Long runs with letters, and their long parts, with their length class and p-value."""
    def tested(m: Column) -> Column:
        body = F.rtrim(m["value"], F.lit("="))
        p = F.coalesce(*[F.when(F.translate(body, a, "") == "", randomness(body, a))
                         for a in ALPHABETS.values()], F.lit(0.0))
        return F.struct(m["start"].alias("start"), m["end"].alias("end"), p.alias("p"),
                        F.least(F.lit(8), F.floor(F.log2(F.char_length(body).cast("double")) * 2 - 8))
                        .cast("int").alias("length_class"))
    runs = F.array_distinct(F.concat(matches(text, CANDIDATE), matches(text, PART)))
    return F.transform(F.filter(runs, lambda m: m["value"].rlike("[A-Za-z]")), tested)


def rejection_levels(keys: DataFrame, rate: float) -> DataFrame:
    """Per ``length_class``, the ``level`` up to which p-values reject randomness.

    Benjamini and Hochberg: the largest p with at least m * p / rate of the class's
    m values at or below it.  Values are counted in steps of the logarithm, each
    taken at its upper end, so the table stays small and the rate is kept.
    """
    step = F.greatest(F.lit(-400), F.ceil(F.log10(F.greatest("p", F.lit(1e-40))) * 10))
    counts = keys.groupBy("length_class", step.alias("step")).agg(F.count("*").alias("n"))
    whole = W.partitionBy("length_class")
    below = F.sum("n").over(whole.orderBy("step"))
    edge = F.pow(F.lit(10.0), F.col("step") / 10)
    return (counts.withColumns({"below": below, "all": F.sum("n").over(whole), "edge": edge})
            .groupBy("length_class")
            .agg(F.coalesce(F.max(F.when(F.col("edge") * F.col("all") <= rate * F.col("below"), F.col("edge"))),
                            F.lit(-1.0)).alias("level")))


def find_secrets(docs: DataFrame, columns: list[str] | None = None, rate: float = 0.05) -> DataFrame:
    """``columns`` of ``docs`` (all by default) plus ``secrets``: an array of ``start``, ``kind``, ``end``.

    Kinds are numbered as in ``KINDS``: values assigned to a secret's name (6 or more
    characters), access keys, hexadecimal strings, and other random keys that touch
    none of these.  Places count code points; spans are in order of start, then
    kind.  Null and empty texts have none.  Repeated rows each get theirs.  A column
    of ``docs`` named ``secrets`` gives way.
    """
    columns = [c for c in docs.columns if c.lower() != "secrets"] if columns is None else columns
    text = F.coalesce("text", F.lit(""))
    scanned = written(docs.select(
        *columns, F.filter(matches(text, ASSIGN, 2), lambda m: F.char_length(m["part"]) >= 6).alias("_assign"),
        matches(text, ACCESS).alias("_access"), matches(text, HEX).alias("_hex"),
        candidate_keys(text).alias("_keys")), "secret-scan", "zstd")
    levels = rejection_levels(scanned.select(F.inline("_keys")), rate).collect()  # one row per length class
    level = F.create_map(*[F.lit(x) for row in levels for x in row], F.lit(-1), F.lit(-1.0))

    def spans(column: str, kind: int) -> Column:
        return F.transform(column, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))

    known = F.concat(*[spans(c, k) for k, c in enumerate(["_assign", "_access", "_hex"])])
    random = F.filter("_keys", lambda m: (m["p"] > F.element_at(level, m["length_class"])) & ~F.exists(
        "_known", lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"])))
    whole = F.filter("_keys", lambda m: ~F.exists("_keys", lambda k: (  # no parts of another key
        k["start"] <= m["start"]) & (m["end"] <= k["end"]) & (m["end"] - m["start"] < k["end"] - k["start"])))
    return (scanned.withColumn("_known", known).withColumn("_keys", random).withColumn("_keys", whole)
            .select(*columns, F.array_sort(F.concat("_known", spans("_keys", 3))).alias("secrets")))


def described(secrets: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame) -> DataFrame:
    """The same rows with each secret in ``text`` replaced by ``<secret>``, overlapping ones together."""
    def rewritten(spans: Column) -> Column:
        ends = running(F.transform(spans, lambda s: s["end"]), F.greatest)  # where the text before is done
        text = F.col("text")

        def assembled(done: Column) -> Column:
            pieces = F.transform(spans, lambda s, i: F.when(
                s["start"] >= F.coalesce(F.get(done, i - 1), F.lit(0)),
                F.concat(F.substring(text, F.coalesce(F.get(done, i - 1), F.lit(0)) + 1,
                                     s["start"] - F.coalesce(F.get(done, i - 1), F.lit(0))), F.lit("<secret>"))
            ).otherwise(""))
            return F.concat(F.array_join(pieces, ""), F.substring(
                text, F.element_at(done, -1) + 1, F.char_length(text)))
        return let(ends, assembled)

    clean = F.when(F.size("secrets") > 0, let(F.col("secrets"), rewritten)).otherwise(F.col("text"))
    numbered = ["text" if name.lower() == "text" else f"_{i}" for i, name in enumerate(docs.columns)]  # no name clashes
    return find_secrets(docs.toDF(*numbered)).withColumn("text", clean).select(numbered).toDF(*docs.columns)


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document: counts by kind, all spans, and a checksum of the pattern-based ones."""
    docs = read(spark, tables_dir, "documents")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] < 3)
    return find_secrets(docs, ["doc_id"]).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(described(base), 256).alias("base_sha256"), described(F.col("secrets")).alias("spans"))
