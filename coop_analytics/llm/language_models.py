"""Scoring texts by how much better a target language model predicts them than a background one.

Both models are interpolated bigram models with exact counts of all words and
pairs: the target model on chosen documents, the background model on all, with its
counts thinned to the size of the target. Documents are gathered into blocks of
several megabytes, kept as numbered words. Each block sends its different words and
pairs, sorted by hash, to the ranges of hashes they lie in. There the counts of all
blocks are added up, and each block gets back the totals alone, in the order in
which it sent the hashes. So a pair costs a few bytes for each block that has it,
and no task holds more than one block or one range.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coop_analytics.llm.ngrams import mixed, word_hashes
from coop_analytics.llm.tables import stored
from coop_analytics.llm.text import read_table

#: Characters of text that are scored together.
BLOCK = 6_000_000
#: Words and pairs, counted in each place, that a range of hashes holds on average.
RANGE = 4_000_000
#: Words after which a pair's own frequency weighs as much as its second word's.
HALF_WEIGHT = 8.0
SCORES = "doc_id long, n_tokens long, target_loss double, background_loss double, score double"
BLOCKS = "doc_ids array<long>, n_words array<long>, targets array<boolean>, vocabulary binary, words binary"


def packed(x: np.ndarray) -> bytes:
    """Whole numbers, compressed: all their lowest bytes first, then all second ones, and so on."""
    planes = x.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(x).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    """The numbers that :func:`packed` got."""
    n = int.from_bytes(data[:8], "little")
    planes = pa.decompress(data[8:], 8 * n, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, n).T).view("<u8").ravel()


def _gathered(size: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function that makes one row of each ``size`` characters of neighbouring texts."""

    def block(rows: list[tuple]) -> pa.RecordBatch:
        ids, targets, words = zip(*rows)
        vocabulary, at = np.unique(np.concatenate(words), return_inverse=True)
        columns = [pa.array([list(ids)], pa.list_(pa.int64())), pa.array([[len(w) for w in words]], pa.list_(pa.int64())),
                   pa.array([list(targets)], pa.list_(pa.bool_())), pa.array([packed(vocabulary)]), pa.array([packed(at)])]
        return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in BLOCKS.split(", ")])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, full = [], 0
        for batch in batches:
            for i, text, target in zip(*(batch.column(c) for c in ("doc_id", "text", "target"))):
                text = text.as_py()
                rows.append((i.as_py(), target.as_py(), mixed(word_hashes(text))))
                full += len(text or "")
                if full >= size:
                    yield block(rows)
                    rows, full = [], 0
        if rows:
            yield block(rows)

    return run


class Grams:
    """The different words and pairs of neighbours in a block of texts, with their counts in it.

    They are 63-bit hashes, even for words and odd for pairs.
    """

    def __init__(self, n_words: list[int], targets: list[bool], vocabulary: bytes, words: bytes):
        self.n_words = np.array(n_words, np.int64)
        self.n_pairs = np.maximum(self.n_words - 1, 0)
        every = unpacked(vocabulary)[unpacked(words).astype(np.int64)]
        within = np.ones(max(0, len(every) - 1), bool)
        ends = np.cumsum(self.n_words)
        within[ends[(ends > 0) & (ends < len(every))] - 1] = False
        pairs = mixed(every[:-1] * np.uint64(3) + every[1:])[within]
        grams = np.concatenate([every & ~np.uint64(1), pairs | np.uint64(1)]).view(np.int64)
        self.different, self.at, self.n = np.unique(grams, return_inverse=True, return_counts=True)
        chosen = np.array(targets, np.float64)
        chosen = np.concatenate([np.repeat(chosen, self.n_words), np.repeat(chosen, self.n_pairs)])
        self.n_target = np.bincount(self.at, chosen, len(self.n)).astype(np.int64)

    def texts(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places in ``different`` of each text's words and pairs."""
        words, pairs = np.split(self.at, [int(self.n_words.sum())])
        return zip(np.split(words, np.cumsum(self.n_words)[:-1]), np.split(pairs, np.cumsum(self.n_pairs)[:-1]))


def _sent(bits: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function that parts each block's grams and counts by the first ``bits`` bits of the hash."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block, *row = (batch.column(c)[i].as_py() for c in ("block", "n_words", "targets", "vocabulary", "words"))
                grams = Grams(*row)
                ranges, starts = np.unique(grams.different >> (64 - bits), return_index=True)
                steps, counts, n_target = (np.split(x, starts[1:]) for x in (grams.different, grams.n, grams.n_target))
                columns = [[packed(np.diff(x.view(np.uint64), prepend=np.uint64(0))) for x in steps], *([packed(x) for x in c] for c in (counts, n_target))]
                if len(ranges):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ranges), block)), pa.array(ranges), *map(pa.array, columns)],
                                                     names=["block", "range", "steps", "n", "n_target"])

    return run


def _totals(sent: pa.Table) -> pa.Table:
    """For each block the counts that its grams of one range have in all blocks together."""
    steps = [unpacked(x.as_py()) for x in sent.column("steps")]
    different, at = np.unique(np.concatenate([np.cumsum(x, dtype=np.uint64) for x in steps]), return_inverse=True)
    cuts, totals = np.cumsum([len(x) for x in steps])[:-1], []
    for name in ("n", "n_target"):
        counts = np.concatenate([unpacked(x.as_py()) for x in sent.column(name)])
        total = np.bincount(at, counts, len(different)).astype(np.int64)
        totals.append(pa.array([packed(x) for x in np.split(total[at], cuts)]))
    # The range's different words stand in one of its rows.
    n_different = np.zeros(len(steps), np.int64)
    n_different[0] = (different & np.uint64(1) == 0).sum()
    return pa.table([sent.column("block"), sent.column("range"), *totals, pa.array(n_different)],
                    names=["block", "range", "n", "n_target", "n_different"])


def thinned(grams: np.ndarray, counts: np.ndarray, ratio: float) -> np.ndarray:
    """How many of ``counts`` stay if each one does with probability ``ratio``; a gram's draw is the same in every block."""
    if ratio >= 1 or ratio <= 0:
        return counts * float(ratio > 0)
    draw = ((mixed(grams.view(np.uint64) ^ np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(11)) + 0.5) / 2.0 ** 53
    out, mean = np.zeros(len(counts)), counts * ratio
    many = np.flatnonzero(mean > 100)
    out[many] = np.rint(mean[many] + np.sqrt(mean[many] * (1 - ratio)) * [NormalDist().inv_cdf(u) for u in draw[many].tolist()])
    out[many] = np.clip(out[many], 0, counts[many])
    # The others by the inverse of the distribution function, one more kept at a time.
    left, k = np.flatnonzero(mean <= 100), 0
    chance = np.exp(counts[left] * np.log1p(-ratio))
    below = chance.copy()
    while len(left):
        on = (draw[left] > below) & (k < counts[left])
        left, chance, below = left[on], chance[on], below[on]
        chance = chance * (counts[left] - k) / (k + 1) * (ratio / (1 - ratio))
        below, k = below + chance, k + 1
        out[left] = k
    return out


def _loss(counts: np.ndarray, own: float, words: np.ndarray, pairs: np.ndarray, total: float, n_different: int) -> float:
    """Mean negative log probability of the words, less ``own`` times their own text's counts."""
    def seen(x: np.ndarray) -> np.ndarray:
        c = counts[x].astype(np.float64)
        if own and len(x):
            _, back, n = np.unique(x, return_inverse=True, return_counts=True)
            c -= own * n[back]
        return np.maximum(c, 0)

    single = seen(words)
    p = (single + 1) / (max(0.0, total - own * len(words)) + n_different + 1)
    before = single[:-1]
    pair = np.divide(seen(pairs), before, out=np.zeros(len(before)), where=before > 0)
    weight = before / (before + HALF_WEIGHT)
    p[1:] = weight * np.minimum(pair, 1) + (1 - weight) * p[1:]
    return float(-np.log(p).mean())


def score_documents(docs: DataFrame) -> DataFrame:
    """Cross-entropy difference of every row of ``docs`` (doc_id, text, target).

    ``target`` marks the documents of the target model. score is the target loss
    less the background loss, each a mean per word: the lower, the more a text
    is like the target. No document is scored with counts of its own text. A NULL
    or blank text has 0 tokens and NULL losses. NULL in ``target`` means false.
    Without any target document all target losses come from smoothing alone.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("target", F.lit(False)).alias("target"))
    blocks = stored(docs.mapInArrow(_gathered(BLOCK), BLOCKS).withColumn("block", F.monotonically_increasing_id()), "text-blocks")
    sizes = blocks.select(F.explode(F.arrays_zip("n_words", "targets")).alias("of"))
    n_words, n_target = sizes.agg(F.coalesce(F.sum("of.n_words"), F.lit(0)),
                                  F.coalesce(F.sum(F.when(F.col("of.targets"), F.col("of.n_words"))), F.lit(0))).first()
    bits = max(1, (2 * n_words // RANGE).bit_length())
    sent = blocks.mapInArrow(_sent(bits), "block long, range long, steps binary, n binary, n_target binary")
    totals = stored(sent.groupBy("range").applyInArrow(
        _totals, "block long, range long, n binary, n_target binary, n_different long"), "gram-totals")
    n_different = totals.agg(F.coalesce(F.sum("n_different"), F.lit(0))).first()[0]
    # Thinned at random to the target's size, the background has seen no more words than the target.
    ratio = n_target / max(1, n_words)

    def score(block: pa.Table, totals: pa.Table) -> pa.Table:
        ids, targets, *words = (block.column(c)[0].as_py() for c in ("doc_ids", "targets", "n_words", "vocabulary", "words"))
        grams, rows = Grams(words[0], targets, *words[1:]), []
        if totals.num_rows:
            totals = totals.sort_by("range")
            grams.n, grams.n_target = (np.concatenate([unpacked(x.as_py()) for x in totals.column(c)]).astype(np.int64) for c in ("n", "n_target"))
        background = thinned(grams.different, grams.n, ratio)
        for i, chosen, (words, pairs) in zip(ids, targets, grams.texts()):
            if not len(words):
                rows.append((i, 0, None, None, None))
                continue
            a = _loss(grams.n_target, float(chosen), words, pairs, n_target, n_different)
            b = _loss(background, ratio, words, pairs, n_target, n_different)
            rows.append((i, len(words), a, b, a - b))
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())
        return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                        names=["doc_id", "n_tokens", "target_loss", "background_loss", "score"])

    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(score, SCORES)


def score_by_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document scored against those labelled good and not toxic."""
    good = read_table(spark, data_dir, "labels").where("quality = 1 AND toxic = 0").select("doc_id", F.lit(True).alias("target"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    # The labels of a large corpus are too many to send whole to every task.
    return score_documents(docs.join(good.distinct().hint("merge"), "doc_id", "left"))
