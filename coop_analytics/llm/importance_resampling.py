"""Drawing the documents that look most like a target corpus, by hashed n-gram importance.

Every run of words is a feature and falls into one of a fixed number of buckets
by its CRC-32. A bucket gains weight where the target holds more of it than the
documents do. A document's weight is the mean gain of its features; Gumbel noise
from a hash of its id turns the highest weights into a draw without replacement.

CRC-32 is linear over XOR, so the checksums of all features of a batch come from
one table lookup for each byte, by value and distance from the feature's end, and
one XOR reduction over each feature's span.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coop_analytics.llm.tables import stored
from coop_analytics.llm.text import read_table
from coop_analytics.operators.scans import number_in_order

BUCKETS = 10_000
LONGEST = 1
MIN_WORDS = 20
PERCENT = 10
SEED = 2024

#: Bytes of a feature that one table lookup covers; longer features are folded from blocks of this length.
REACH = 64
#: Bytes of text that are cut into words at once, and of features that are looked up at once; they bound what a
#: task holds beside its texts.
TEXT_CHUNK, CHUNK = 8 << 20, 1 << 20

# Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


@lru_cache(1)
def position_table() -> np.ndarray:
    """``table[d, b]``: what byte ``b`` adds to a checksum when ``d`` bytes follow it."""
    return np.array([[zlib.crc32(bytes([b]) + bytes(d)) ^ zlib.crc32(bytes(d + 1)) for b in range(256)]
                     for d in range(REACH)], np.uint32)


@lru_cache(64)
def block_shift(power: int) -> np.ndarray:
    """Four tables, one for each byte of a partial checksum, that move it ``2 ** power`` blocks further from the end."""
    if power:
        half = block_shift(power - 1)
        return moved(half.ravel(), half).reshape(4, 256)
    # A zero byte after the message maps its checksum's linear part through the same table as a byte of data.
    step = position_table()[0]
    out = np.arange(256, dtype=np.uint32)[None] << (8 * np.arange(4, dtype=np.uint32))[:, None]
    for _ in range(REACH):
        out = step[out & 255] ^ (out >> 8)
    return out


def moved(crc: np.ndarray, shift: np.ndarray) -> np.ndarray:
    return shift[0][crc & 255] ^ shift[1][crc >> 8 & 255] ^ shift[2][crc >> 16 & 255] ^ shift[3][crc >> 24]


def _constants(length: np.ndarray) -> np.ndarray:
    """Checksum of as many zero bytes as each feature has."""
    sizes, where = np.unique(length, return_inverse=True)
    return np.array([zlib.crc32(bytes(int(n))) for n in sizes], np.uint32)[where]


def span_checksums(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Unsigned CRC-32 of each span ``data[start:start + length]``; spans may overlap and have a byte at least."""
    if not len(start):
        return np.zeros(0, np.uint32)
    blocks = -(-length // REACH)
    owner = np.repeat(np.arange(len(start)), blocks)
    first = np.cumsum(blocks) - blocks
    # Blocks are counted from the end of their span, so that only its first one can be short.
    after = blocks[owner] - 1 - (np.arange(len(owner)) - first[owner])
    end = (start + length)[owner] - after * REACH
    size = np.minimum(REACH, end - start[owner])
    at = np.cumsum(size) - size
    distance = np.repeat(at + size, size) - 1 - np.arange(size.sum())
    parts = np.bitwise_xor.reduceat(position_table()[distance, data[np.repeat(end, size) - 1 - distance]], at)
    for power in range(int(after.max()).bit_length()):
        far = np.flatnonzero(after >> power & 1)
        parts[far] = moved(parts[far], block_shift(power))
    return np.bitwise_xor.reduceat(parts, first) ^ _constants(length)


def features(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, bucket) arrays of the features of ``texts``, a bounded number of bytes at a time."""
    size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(size) // TEXT_CHUNK)) + 1), len(texts)]
    for low, high in zip(cuts, cuts[1:]):
        for text, bucket in _features(texts.slice(low, high - low), longest, buckets):
            yield text + low, bucket


def _features(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    _, offsets, raw = texts.buffers()
    if not len(texts) or raw is None:
        return
    wide = pa.types.is_large_string(texts.type)
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(raw[int(ends[0]):int(ends[-1])].to_pybytes().translate(_FOLD), np.uint8)
    ends = ends - ends[0]
    # One space after every text and between words, so that runs of words are spans of one buffer.
    letter = np.concatenate([data != 32, [False]])
    starts = letter[:-1] & ~np.concatenate([[False], letter[:-2]])
    borders = np.unique(ends[:-1][ends[:-1] < len(data)])
    starts[borders] = letter[borders]
    start = np.flatnonzero(starts)
    if not len(start):
        return
    gap = np.flatnonzero(~letter)
    stop = np.minimum(gap[np.searchsorted(gap, start)], np.append(start[1:], len(data)))
    text = np.searchsorted(ends, start, side="right") - 1
    size = stop - start
    if longest > 1:
        keep = np.repeat(start - (np.cumsum(size + 1) - size - 1), size + 1) + np.arange((size + 1).sum())
        spaced = np.append(data, np.uint8(32))[np.minimum(keep, len(data))]
        start = np.cumsum(size + 1) - size - 1
        spaced[start + size] = 32
        data, stop = spaced, start + size
    for n in range(1, longest + 1):
        one, last = np.arange(len(start) - n + 1), np.arange(n - 1, len(start))
        inside = text[one] == text[last]
        one, last = one[inside], last[inside]
        length = stop[last] - start[one]
        cut = np.flatnonzero(np.diff(np.cumsum(length) // CHUNK)) + 1
        for part in np.split(np.arange(len(one)), cut):
            if len(part):
                yield text[one[part]], (span_checksums(data, start[one[part]], length[part]) % buckets).astype(np.int64)


def count_buckets(docs: DataFrame, text: str = "text", longest: int = LONGEST, buckets: int = BUCKETS) -> list[int]:
    """Number of features of all texts in each bucket. One number a bucket reaches the driver."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, bucket in features(batch.column(0), longest, buckets):
                total += np.bincount(bucket, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    found = [0] * buckets
    for r in docs.select(F.col(text).cast("string")).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(
            F.sum("n").alias("n")).collect():
        found[r.bucket] = r.n
    return found


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed share in ``target`` to that in ``corpus``, floored."""
    s_all, t_all = float(sum(corpus) + len(corpus)), float(sum(target) + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all))) for s, t in zip(corpus, target)],
                    np.int64)


def _weigher(gains: np.ndarray, longest: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, total = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            words = n
            for text, bucket in features(batch.column(1), longest, len(gains)):
                n = n + np.bincount(text, minlength=len(n))
                np.add.at(total, text, gains[bucket])
            if longest > 1:
                for text, _ in features(batch.column(1), 1, len(gains)):
                    words = words + np.bincount(text, minlength=len(n))
            else:
                words = n
            weight = np.where(n > 0, total // np.maximum(n, 1), 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (words, n, weight))],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    return run


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, longest: int = LONGEST,
             buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) for every row of ``docs`` (doc_id, text).

    Of the rows with ``min_words`` words or more, ``percent`` in a hundred
    (rounded down) are drawn, highest score first, the smaller doc_id first among
    equals; ``rank`` counts them from 1 and is NULL for all others. ``target``
    needs a column ``text``. Words are runs of letters, digits and characters
    beyond ASCII, in lower case as far as A-Z go. NULL and empty texts have no features and weigh 0.
    Repeated rows are drawn each on its own, with equal scores. A NULL doc_id is
    hashed as an empty one and comes first among equals. Other columns are not read. An empty
    ``target`` weighs all buckets by their rarity in ``docs``.
    """
    gains = bucket_gains(count_buckets(docs, longest=longest, buckets=buckets),
                         count_buckets(target, longest=longest, buckets=buckets))
    weighed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _weigher(gains, longest), "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise), "importance")
    enough = F.col("n_words") >= min_words
    drawn = percent * scored.where(enough).count() // 100
    order = [F.when(enough, F.col("score")).desc_nulls_last(), F.col("doc_id").asc_nulls_first()]
    ranked = number_in_order(scored, order, 1, "rank")
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))


def draw_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark's texts, with the scores of all."""
    found = resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
