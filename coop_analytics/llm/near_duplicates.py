"""Groups of near-duplicate texts by the Jaccard similarity of their word runs.

1. Texts with equal sets of 5-word runs form one class; only one text of each
   class goes on.
2. Classes that share a band of MinHash values become candidates. Every class
   is linked with the least class of each band, and connected components of
   these links hold all candidate pairs.
3. In a component, pairs are compared 32 MinHash values at a time. A pair is
   dropped once the posterior probability that it reaches the threshold falls
   below the tolerance; the rest is compared exactly. Large components are cut
   into blocks that meet in different tasks.
4. The pairs that pass connect the final groups, again by components. Pairs are
   counted where they are compared and never leave the task one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coop_analytics.llm.components import components
from coop_analytics.llm.ngrams import mixed, runs, word_hashes
from coop_analytics.llm.tables import stored
from coop_analytics.llm.text import read_table

RUN = 5
SIMILARITY = 0.8
#: A pair at the threshold shares a band with probability 1 - (1 - 0.8 ** 6) ** 32, over 0.9999.
BANDS, ROWS = 32, 6
STEP = 32
TOLERANCE = 1e-4
BLOCK_WORDS = 1_000_000


@lru_cache(1)
def _seeds() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(11)
    values = random.integers(0, 1 << 32, (2, BANDS * ROWS), np.uint32)
    return values[0] | np.uint32(1), values[1]


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """BANDS * ROWS MinHash values of a set of 64-bit hashes."""
    factor, shift = _seeds()
    low, out = (shingles >> np.uint64(32)).astype(np.uint32), np.full(len(factor), 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 2048):
        part = (low[i:i + 2048, None] ^ shift) * factor
        out = np.minimum(out, (part ^ (part >> np.uint32(15))).min(0))
    return out


def least_matches(compared: int, similarity: float, tolerance: float) -> int:
    """Fewest equal values among ``compared`` that leave a pair in.

    With a uniform prior the similarity given m equal values of n follows
    Beta(m + 1, n - m + 1), and it is at least t with the probability that n + 1
    throws of a coin with chance t show at most m heads.
    """
    n, below = compared + 1, 0.0
    for m in range(compared + 1):
        below += comb(n, m) * similarity ** m * (1 - similarity) ** (n - m)
        if below >= tolerance:
            return m
    return compared


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, classes, sizes, bands = [], [], [], []
        for i, text in zip(batch.column("_id").to_pylist(), batch.column("text")):
            words = word_hashes(text.as_py())
            if not len(words):
                continue
            shingles = np.unique(runs(words, RUN))
            values = min_hashes(shingles).reshape(BANDS, ROWS).astype(np.uint64)
            band = np.arange(BANDS, dtype=np.uint64)
            for r in range(ROWS):
                band = mixed(band * np.uint64(0x9E3779B97F4A7C15) + values[:, r])
            ids.append(i)
            classes.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            sizes.append(len(words))
            bands.append(band.view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.string()), pa.array(classes, pa.binary()), pa.array(sizes, pa.int64()),
             pa.array([b.tolist() for b in bands], pa.list_(pa.int64()))], names=["_id", "class", "words", "bands"])


def _linked(sets: list[np.ndarray], side: np.ndarray, similarity: float, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i < j) that reach the similarity; with two sides only pairs across them."""
    signs = np.stack([min_hashes(s) for s in sets])
    signs = signs[:, np.random.default_rng(5).permutation(signs.shape[1])]
    size = np.array([len(s) for s in sets])
    owner, flat = np.repeat(np.arange(len(sets)), size), np.concatenate(sets)
    codes = np.unique(flat, return_inverse=True)[1]
    ends = np.cumsum(size)
    left, right, seen = [], [], np.zeros(len(codes), bool)
    for i in range(len(sets) - 1):
        j = np.arange(i + 1, len(sets))
        if side.any():
            j = j[side[j] != side[i]]
        j = j[np.minimum(size[i], size[j]) >= similarity * np.maximum(size[i], size[j])]
        equal = np.zeros(len(j), np.int64)
        for at in range(0, signs.shape[1], STEP):
            if not len(j):
                break
            equal += (signs[j, at:at + STEP] == signs[i, at:at + STEP]).sum(1)
            stay = equal >= least_matches_at(at + STEP, similarity, tolerance)
            j, equal = j[stay], equal[stay]
        if not len(j):
            continue
        mine = codes[ends[i] - size[i]:ends[i]]
        seen[mine] = True
        if 2 * size[j].sum() > len(codes):
            shared = np.bincount(owner[seen[codes]], minlength=len(sets))[j]
        else:
            shared = np.array([np.count_nonzero(seen[codes[ends[k] - size[k]:ends[k]]]) for k in j])
        seen[mine] = False
        j = j[shared >= similarity * (size[i] + size[j] - shared) - 1e-9]
        left.append(np.full(len(j), i))
        right.append(j)
    none = np.zeros(0, np.int64)
    return np.concatenate(left or [none]), np.concatenate(right or [none])


least_matches_at = lru_cache(None)(least_matches)


def _compare(similarity: float, tolerance: float):
    def run(table: pa.Table) -> pa.Table:
        ids, copies = table.column("rep").to_pylist(), table.column("copies").to_numpy()
        sets = [np.unique(runs(word_hashes(t.as_py()), RUN)) for t in table.column("text")]
        i, j = _linked(sets, table.column("_side").to_numpy(), similarity, tolerance)
        links, least = np.zeros(len(ids), np.int64), np.arange(len(ids))
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        while len(i):
            low = np.minimum(least[i], least[j])
            before = least.copy()
            np.minimum.at(least, i, low)
            np.minimum.at(least, j, low)
            least = least[least]
            if (least == before).all():
                break
        return pa.table({"rep": pa.array(ids, pa.string()), "near": pa.array([ids[k] for k in least], pa.string()),
                         "links": pa.array(links, pa.int64())})

    return run


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, tolerance: float = TOLERANCE) -> DataFrame:
    """(text_key, group_key, n_links) for every different text in ``docs`` that has words.

    text_key is the MD5 of the text. group_key names its group: texts that are
    connected by pairs of at least ``similarity``. n_links counts the other rows
    of ``docs`` that reach it with this text, copies included. Texts shorter than
    five words are one run. NULL and blank texts are like no other and left out.
    """
    counted = docs.where("text IS NOT NULL").select(F.md5("text").alias("_id"), "text")
    sketches = stored(counted.mapInArrow(_sketch, "_id string, class binary, words long, bands array<long>"), "sketches")
    classes = stored(sketches.groupBy("class").agg(
        F.min("_id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.max("words").alias("words"),
        F.first("bands").alias("bands")).withColumn("code", F.xxhash64("rep")), "classes")
    texts = sketches.select("_id", "class").distinct().join(classes.select("class", "rep", "copies"), "class")
    # Two classes with one code only land in one component, where their texts are compared anyway.
    bands = classes.select("code", F.explode("bands").alias("band"))
    least = bands.groupBy("band").agg(F.min("code").alias("least"), F.max("code").alias("most")).where("most > least")
    candidates = components(bands.join(least, "band").select(F.col("code").alias("a"), F.col("least").alias("b")))
    candidates = classes.select("code", "rep", "copies", "words").join(candidates.withColumnRenamed("node", "code"), "code")
    candidates = stored(candidates.drop("code"), "candidates")
    sizes = candidates.groupBy("component").agg(F.sum("words").alias("size"), F.count(F.lit(1)).alias("n"))
    blocks = F.ceil(F.greatest(F.col("size") / BLOCK_WORDS, F.col("n") / 1000)).cast("int")
    candidates = candidates.join(sizes.select("component", blocks.alias("_blocks")), "component")
    candidates = candidates.withColumn("_block", F.pmod(F.xxhash64("rep"), F.col("_blocks")).cast("int"))
    every = F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda k: F.struct(
        F.least(k, F.col("_block")).alias("low"), F.greatest(k, F.col("_block")).alias("high")))
    dealt = candidates.select("rep", "copies", "component", "_block", F.explode(every).alias("cell"))
    side = F.when(F.col("cell.low") != F.col("cell.high"), F.when(F.col("_block") == F.col("cell.low"), 1).otherwise(2)).otherwise(0)
    # Candidates grow with the corpus, so their texts are found by a merge join at every size.
    bodies = counted.withColumnRenamed("_id", "rep").dropDuplicates(["rep"]).join(
        candidates.select("rep").hint("merge"), "rep", "left_semi")
    found = dealt.withColumn("_side", side).join(bodies, "rep").groupBy("component", "cell").applyInArrow(
        _compare(similarity, tolerance), "rep string, near string, links long")
    found = stored(found, "near-pairs")
    groups = components(found.select(F.col("rep").alias("a"), F.col("near").alias("b"))).withColumnRenamed("node", "rep")
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    return texts.join(groups, "rep", "left").join(links, "rep", "left").select(
        F.col("_id").alias("text_key"), F.coalesce("component", "rep").alias("group_key"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))


def group_documents(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) as doc_id, class_id and n_links.

    class_id is the least doc_id of the group. A text without words is a group
    of its own, under its own doc_id. Repeated rows are copies of each other.
    """
    docs = docs.select("doc_id", "text")
    keyed = docs.select("doc_id", F.md5("text").alias("text_key"))
    found = stored(keyed.join(near_duplicates(docs, similarity), "text_key", "left"), "grouped")
    least = found.where("group_key IS NOT NULL").groupBy("group_key").agg(F.min("doc_id").alias("class_id"))
    return found.join(least, "group_key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group and number of links of every document."""
    return group_documents(read_table(spark, data_dir, "documents"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that have the least doc_id of their group; NULL ids stay."""
    kept = group_documents(docs).where("doc_id = class_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").unionAll(docs.where("doc_id IS NULL"))
