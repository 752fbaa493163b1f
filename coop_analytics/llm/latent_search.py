"""Finding benchmark passages in documents, also reworded ones, by latent semantic retrieval.

Benchmark passages are cut into parts of about one stretch of text, which become TF-IDF vectors,
weighted by how many passages hold a word. A randomised SVD, whose products are summed over
partitions, gives the latent space. Stretches of documents that share word pairs with the benchmark are projected into it;
where one points the same way as a part, the longest common subsequence of words of the whole
passage and the part's telling words decide.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coop_analytics.llm.text import read_table, words

RANK = 128
STRETCH = 40
COSINE = 0.3
SHARED = 0.7
#: Benchmark words that one pass over the documents searches for; they bound what each task holds.
BLOCK_WORDS = 800_000
#: Word pairs of the benchmark that a stretch needs at most to be looked at.
MOST_PAIRS = 16


def plain(word: bytes) -> str:
    """The word in lower case without marks at its ends."""
    return word.decode().lower().strip(".,;:!?\"'()[]|#*$%&<>")


class Vocabulary(dict):
    """Number of each word as written; -1 for words of no benchmark passage."""

    def __init__(self, known: dict[str, int], most: int = 500_000):
        self.known, self.most = known, most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        found = self[word] = self.known.get(plain(word), -1)
        return found

    def numbers(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().split()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def common_length(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit for each place in ``b``."""
    places: dict[int, int] = {}
    for i, x in enumerate(b.tolist()):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(b)) - 1
    row = full
    for x in a.tolist():
        if x in places:
            hit = row & places[x]
            row = (row + hit | row - hit) & full
    return len(b) - row.bit_count()


class Index:
    """Latent vectors of the parts of one block of benchmark passages (item_id, words)."""

    def __init__(self, items: list[tuple[int, list[str]]]):
        self.ids = [i for i, _ in items]
        self.known = {w: k for k, w in enumerate(sorted({w for _, x in items for w in x}))}
        self.items = [np.array([self.known[w] for w in x], np.int64) for _, x in items]
        self.weight = np.ones(len(self.known), np.float32)
        self.space = np.zeros((len(self.known), 0), np.float32)
        #: (passage, place of its first word) of each part, and the part's words.
        self.parts, self.part_words = [], []
        for k, x in enumerate(self.items):
            cuts = np.linspace(0, len(x), max(1, round(len(x) / STRETCH)) + 1).astype(int)
            self.parts += [(k, int(at)) for at in cuts[:-1]]
            self.part_words += [x[a:b] for a, b in zip(cuts, cuts[1:])]
        pairs = [self.pair(x[:-gap], x[gap:]) for x in self.items for gap in (1, 2)]
        bits = max(20, (16 * sum(map(len, pairs))).bit_length())
        self.shift = np.uint64(64 - bits)
        self.paired = np.zeros(1 << bits, bool)
        for p in pairs:
            self.paired[p >> self.shift] = True
        # n words have 2n - 3 pairs with at most one word between. Each of the words that may be missing breaks four.
        shortest = min(map(len, self.items), default=0)
        self.least_pairs = max(1, min(MOST_PAIRS, int((2 - 4 * (1 - SHARED)) * shortest - 3)))

    @staticmethod
    def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + b.astype(np.uint64)) * np.uint64(0xC4CEB9FE1A85EC53)

    def weigh(self) -> None:
        """Weigh words by how few different passages hold them; none weighs less than 1.

        How many documents hold a word says nothing here: a passage that leaked
        into most of them makes all its words frequent. The root keeps words of no
        passage from outweighing a short passage of frequent words beside them.
        """
        different = {x.tobytes(): x for x in self.items}.values()
        held = np.bincount(np.concatenate([np.unique(x) for x in different]), minlength=len(self.known))
        self.weight = np.sqrt(1 + np.log(len(different) / held)).astype(np.float32)
        self.unseen = float(np.sqrt(1 + np.log(len(different))))
        self.telling = [x[np.argsort(-self.weight[x], kind="stable")[:max(4, len(x) // 3)]] for x in self.part_words]
        self.asked = np.full((len(self.telling), max(map(len, self.telling))), len(self.known))
        for row, x in zip(self.asked, self.telling):
            row[:len(x)] = x
        self.enough = np.array([-(-len(x) // 2) for x in self.telling])

    def fit(self, spark: SparkSession, rank: int = RANK, rounds: int = 2, seed: int = 1) -> None:
        """Randomised SVD of the parts by word: sums of products over partitions, then a small factorisation."""
        width = min(rank, len(self.parts), len(self.known))
        basis = np.random.default_rng(seed).standard_normal((len(self.known), width)).astype(np.float32)
        rows = spark.sparkContext.parallelize(self.part_words, max(1, len(self.parts) // 1000))
        for _ in range(rounds + 1):
            sent = spark.sparkContext.broadcast((basis, self.weight))

            def product(part: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
                space, weight = sent.value
                out = np.zeros_like(space)
                for x in part:
                    np.add.at(out, x, weight[x][:, None] * (weight[x] @ space[x]))
                yield out

            basis = np.linalg.qr(rows.mapPartitions(product).treeReduce(np.add))[0].astype(np.float32)
        self.space = basis * self.weight[:, None]
        latent = np.stack([self.space[x].sum(0) for x in self.part_words])
        # A part scores 1 with itself, however much of it the latent space holds.
        length = np.array([np.linalg.norm(self.weight[x]) for x in self.part_words], np.float32)
        self.latent = latent * (length / np.maximum((latent * latent).sum(1), 1e-3))[:, None]

    def likely(self, x: np.ndarray, half: int, blocks: int) -> np.ndarray:
        """The stretches (two neighbouring blocks of ``half`` words each) with enough word pairs of the benchmark."""
        found = np.zeros(blocks + 1, np.int64)
        for gap in (1, 2):
            at = np.flatnonzero((x[:-gap] >= 0) & (x[gap:] >= 0))
            at = at[self.paired[self.pair(x[at], x[at + gap]) >> self.shift]]
            found += np.bincount(at // half, minlength=blocks + 1)
        return np.flatnonzero(found[:-1] + found[1:] >= self.least_pairs)

    def search(self, x: np.ndarray, cosine: float, shared: float) -> Iterator[tuple[int, float, float]]:
        """(item, cosine, share of its words in common order) for each passage found among the words ``x``."""
        # Stretches overlap by half: each is two neighbouring blocks of words.
        half, blocks = STRETCH // 2, -(-len(x) // (STRETCH // 2))
        full = self.likely(x, half, blocks)
        if not len(full):
            return
        read = np.zeros(blocks + 1, bool)
        read[full] = read[full + 1] = True
        # Only parts with half of their telling words anywhere in the text can be found. Unknown words (-1) set the last flag.
        seen = np.zeros(len(self.known) + 1, bool)
        seen[x] = True
        seen[-1] = False
        parts = np.flatnonzero(np.count_nonzero(seen[self.asked], axis=1) >= self.enough)
        if not len(parts):
            return
        latent = self.latent[parts]
        at = np.flatnonzero(np.repeat(read, half)[:len(x)])
        weight = np.zeros(len(x), np.float32)
        weight[at] = np.where(x[at] >= 0, self.weight[x[at]], self.unseen)
        length = np.bincount(at // half, weight[at] * weight[at], blocks + 1)
        at = at[x[at] >= 0]
        sums = np.zeros((blocks + 1, self.space.shape[1]), np.float32)
        block, first = np.unique(at // half, return_index=True)
        sums[block] = np.add.reduceat(self.space[x[at]], first)
        vectors = (sums[full] + sums[full + 1]) / np.maximum(np.sqrt(length[full] + length[full + 1]), 1e-9)[:, None].astype(np.float32)
        best: dict[int, tuple[float, float]] = {}
        tried = set()
        seen[:] = False
        step = max(16, (1 << 22) // len(parts))
        for i in range(0, len(full), step):
            alike = vectors[i:i + step] @ latent.T
            for k, column in zip(*np.nonzero(alike >= cosine)):
                part = parts[column]
                item, offset = self.parts[part]
                words, telling, start = self.items[item], self.telling[part], int(full[i + k]) * half
                # Parts of one occurrence agree on where the passage begins.
                begin = start - offset
                place = item, begin // max(half, len(words) // 8)
                if place in tried:
                    continue
                reach = len(self.part_words[part])
                near = x[max(0, start - reach):start + STRETCH + reach]
                seen[near] = True
                found = np.count_nonzero(seen[telling])
                seen[near] = False
                if 2 * found < len(telling):
                    continue
                tried.add(place)
                slack = min(len(words), STRETCH + len(words) // 4)
                near = x[max(0, begin - slack):max(0, begin + STRETCH + len(words) + slack)]
                share = common_length(near, words) / len(words)
                if share >= shared and share > best.get(item, (0, 0))[1]:
                    best[item] = float(alike[k, column]), share
        for item, (c, share) in best.items():
            yield self.ids[item], c, share


def find_leaks(docs: DataFrame, benchmark: DataFrame, cosine: float = COSINE, shared: float = SHARED) -> DataFrame:
    """(doc_id, item_id, cosine, shared) for each benchmark passage that a text contains, exactly or reworded.

    A passage of any length is found if at least ``shared`` of its words occur in order near a
    stretch whose latent vector reaches ``cosine`` with a part of the passage, along with half of the rarest
    third of the part's words. A single word is not looked for. NULL and empty texts and passages have no finds. Repeated rows are
    found each on its own; an empty benchmark finds nothing. ``benchmark`` is
    searched in blocks, one pass over ``docs`` for each.
    """
    spark, found = docs.sparkSession, None
    kinds = "doc_id long, item_id long, cosine double, shared double"
    rows = benchmark.where("text IS NOT NULL").select("item_id", "text")
    size = rows.agg(F.sum(F.size(words(F.col("text"))))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_WORDS))
    for b in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()
        items = [(r.item_id, [p for w in r.text.encode().split() if (p := plain(w))]) for r in part]
        index = Index([(i, w) for i, w in items if w])
        if not index.items:
            continue
        index.weigh()
        index.fit(spark)
        hits = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_searcher(spark, index, cosine, shared), kinds)
        found = hits if found is None else found.unionAll(hits)
    return spark.createDataFrame([], kinds) if found is None else found


def _searcher(spark: SparkSession, index: Index, cosine: float, shared: float):
    sent = spark.sparkContext.broadcast(index)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = sent.value
        vocabulary = Vocabulary(index.known)
        for batch in batches:
            rows = [(i, *hit) for i, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                    for hit in index.search(vocabulary.numbers(text.as_py()), cosine, shared)]
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 names=["doc_id", "item_id", "cosine", "shared"])

    return run


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark passage."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
