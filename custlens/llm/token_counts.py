"""Count the tokens of each text under a unigram model of word pieces.

The most likely split of a word into pieces is found by dynamic programming
over its prefixes.  The best score of a prefix does not depend on what follows,
so the distinct words are inserted in a trie and every shared prefix is scored
once; the node that ends a word stores the word's token count.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from custlens.llm.common import WORD, read, vocabulary_file

_WORD = re.compile(WORD)
_START = "▁"  # marks the start of a word in the vocabulary


class PieceTrie:
    """Token counts of words, with scores shared along common prefixes.

    ``pieces`` maps each piece to its log-probability.  A character without a
    piece of its own is written as its UTF-8 bytes, one token each, at
    ``byte_score`` apiece.  Of equally likely splits the one with fewer tokens
    counts.  The trie is a cache: at ``max_nodes`` it starts anew.
    """

    def __init__(self, pieces: dict[str, float], byte_score: float, max_nodes: int = 400_000):
        self._pieces = pieces
        self._byte_score = byte_score
        self._longest = max(map(len, pieces), default=1)
        self._max_nodes = max_nodes
        self._clear()

    def _clear(self) -> None:
        self._children: dict[tuple[int, str], int] = {}
        self._best: list[tuple[float, int]] = [(0.0, 0)]  # score and minus the tokens, by node
        self.counts: dict[str, int] = {}  # of the nodes that end a word

    def insert(self, word: str) -> int:
        """Add a word and return its token count."""
        if len(self._best) > self._max_nodes:
            self._clear()
        text, node, path = _START + word, 0, [0]
        for end, char in enumerate(text, 1):
            child = self._children.get((node, char))
            if child is None:
                child = len(self._best)
                self._children[node, char] = child
                self._best.append(self._score(text, end, path))
            node = child
            path.append(node)
        self.counts[word] = count = -self._best[node][1]
        return count

    def _score(self, text: str, end: int, path: list[int]) -> tuple[float, int]:
        """Best split of the prefix of length ``end``; ``path`` has the nodes before it."""
        n_bytes = len(text[end - 1].encode("utf-8", "surrogatepass"))
        before, tokens = self._best[path[end - 1]]
        best = (before + n_bytes * self._byte_score, tokens - n_bytes)
        for start in range(max(0, end - self._longest), end):
            score = self._pieces.get(text[start:end])
            if score is not None:
                before, tokens = self._best[path[start]]
                best = max(best, (before + score, tokens - 1))
        return best


def zipf_scores(ranked: list[str]) -> tuple[dict[str, float], float]:
    """Log-probabilities for pieces listed from most to least frequent, and that of a byte.

    The vocabulary gives ranks, not frequencies; by Zipf's law the frequency is
    taken as the inverse of the rank.  A byte is as rare as the last piece.
    """
    total = math.log(sum(1 / r for r in range(1, len(ranked) + 2)))
    scores = {piece: -math.log(r) - total for r, piece in enumerate(ranked, 1)}
    return scores, -math.log(len(ranked) + 1) - total


@lru_cache(maxsize=1)
def _trie(model: bytes) -> PieceTrie:
    from sentencepiece import SentencePieceProcessor
    sp = SentencePieceProcessor(model_proto=model)
    ids = [i for i in range(sp.get_piece_size())
           if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))]
    ranked = sorted(ids, key=lambda i: -sp.get_score(i))
    return PieceTrie(*zipf_scores([sp.id_to_piece(i) for i in ranked]))


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every row's whole ``text``.

    ``model_path`` names a sentencepiece vocabulary.  Null and empty texts have
    no words and no tokens; repeated rows are counted each.
    """
    with open(model_path, "rb") as f:
        model = f.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = _trie(model)
        for batch in batches:
            words, tokens = [], []
            for text in batch.column("text"):
                found = _WORD.findall(text.as_py() or "")
                total = 0
                for word in found:
                    total += trie.counts.get(word) or trie.insert(word)
                words.append(len(found))
                tokens.append(total)
            yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), pa.array(words, pa.int64()),
                                   pa.array(tokens, pa.int64())], ["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return count_tokens(read(spark, tables_dir, "documents"), vocabulary_file("piece_bpe_32k.model"))
