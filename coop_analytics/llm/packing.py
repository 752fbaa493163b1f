"""Packing documents into sequences of fixed length with set shares of each source.

Documents are dealt at random over lanes of a few million tokens. In a lane each
source is a queue. A window fills by deficit round-robin: every source earns its
share of the window, pays with tokens of its next documents, and carries what
is left, or owed, to the next window. The deficits that a lane starts with are
those that the windows of the lanes before it would leave, so that fractions of
tokens do not get lost between partitions either.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coop_analytics.llm.text import read_table

WINDOW = 4096
END = 2
SIGNS = string.punctuation.encode()
#: Matches words of the letters a-z, ß, à-ö and ø-ÿ.
PLAIN = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+").fullmatch
PIECES = ("doc_id long, source string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long")


class WordIds(dict):
    """Token ids of words as bytes, encoded many at a time.

    Texts are cut at ASCII white space, where the tokenizer cuts them anyway. It
    also parts letters from the signs behind them and lower-cases A-Z, so words
    that differ only in that share one encoding. Small letters of western Europe
    pass its preparation unchanged, so words of these go to its model directly.
    """

    def __init__(self, tokenizer_file: str, most: int = 600_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_file(tokenizer_file), most

    def learn(self, words: set[bytes]) -> None:
        """Make sure that all of ``words`` are here; when the table is full, others go."""
        if len(self) > self.most:
            kept = {w: self[w] for w in words if w in self}
            self.clear()
            self.update(kept)
        parts = {}
        for word in [w for w in words if w not in self]:
            stem = word.rstrip(SIGNS)
            parts[word] = (stem.lower(), word[len(stem):]) if stem.decode().isalpha() else (word, b"")
        new = {p for pair in parts.values() for p in pair if p not in self}
        plain = list(filter(PLAIN, new))
        self._encode_plain(plain)
        others = list(new.difference(plain))
        for i in range(0, len(others), 100):
            self._encode(others[i:i + 100])
        for word, (stem, tail) in parts.items():
            self[word] = self[stem] + self[tail]

    def _encode_plain(self, words: list[bytes]) -> None:
        from tokenizers.pre_tokenizers import ByteLevel

        model, ids, cuts = self.tokenizer.model, [], [0]
        # The model knows bytes as characters of their own; the space between words becomes one that no word has.
        spelled = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(b" ".join(words).decode())
        for word in spelled[0][0].split("\u0120") if words else []:
            ids += [t.id for t in model.tokenize(word)]
            cuts.append(4 * len(ids))
        found = np.array(ids, "<u4").tobytes()
        self.update((w, found[a:b]) for w, a, b in zip(words, cuts, cuts[1:]))

    def _encode(self, words: list[bytes]) -> None:
        texts = [w.decode() for w in words]
        found = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
        ids, places = np.array(found.ids, "<u4").tobytes(), np.array([a for a, _ in found.offsets], np.int64)
        starts = np.cumsum([0] + [len(t) + 1 for t in texts])
        cuts = (4 * np.searchsorted(places, starts)).tolist()
        self.update((w, ids[a:b]) for w, a, b in zip(words, cuts, cuts[1:]))


@lru_cache(1)
def word_ids(tokenizer_file: str) -> WordIds:
    """One table for all tasks of a Python worker."""
    return WordIds(tokenizer_file)


def tokenized(tokenizer_file: str, end: int = END) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function that replaces the column ``text`` by ``ids``: little-endian unsigned 32-bit ids and ``end``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, last = word_ids(tokenizer_file), np.array([end], "<u4").tobytes()
        for batch in batches:
            at = batch.schema.get_field_index("text")
            made = []
            for i in range(0, batch.num_rows, 64):
                texts = [(t.as_py() or "").encode().split() for t in batch.column(at)[i:i + 64]]
                ids.learn(set().union(*texts))
                made += [b"".join(map(ids.__getitem__, words)) + last for words in texts]
            yield batch.set_column(at, "ids", pa.array(made, pa.binary()))

    return run


def fill_windows(totals: np.ndarray, weights: np.ndarray, before: int, window: int) -> Iterator[list[tuple[int, int]]]:
    """For each window the (source, tokens) it takes, until ``totals`` are used up.

    ``before`` is the number of windows in earlier lanes, whose fractions of
    tokens are still owed.
    """
    left, share = totals.copy(), weights / weights.sum()
    deficit = (before * window * share) % 1.0
    while (rest := int(left.sum())) > 0:
        size, open_ = min(window, rest), left > 0
        if not (share[open_] > 0).any():
            share = open_ / open_.sum()
        live = np.where(open_, share, 0.0)
        deficit = np.where(open_, deficit + size * live / live.sum(), 0.0)
        take = np.minimum(np.clip(np.floor(deficit), 0, None).astype(np.int64), left)
        while (short := size - int(take.sum())) != 0:
            # Fractions are left over or overdrawn: whoever is owed most gives, whoever is owed least waits.
            able = take < left if short > 0 else take > 0
            order = np.argsort(np.where(able, (take - deficit) * np.sign(short), np.inf), kind="stable")[:int(able.sum())]
            if abs(short) <= len(order):
                take[order[:abs(short)]] += np.sign(short)
            else:
                room = (left - take)[order[0]] if short > 0 else take[order[0]]
                take[order[0]] += np.sign(short) * min(room, max(1, abs(short) // len(order)))
        deficit, left = deficit - take, left - take
        yield [(int(i), int(take[i])) for i in np.flatnonzero(take)]


def pack(docs: DataFrame, tokenizer_file: str, shares: dict[str | None, float] | None = None, window: int = WINDOW,
         lane_bytes: int = 16 << 20) -> DataFrame:
    """The pieces of all documents (doc_id, source, text) and their places in sequences.

    ``shares`` gives the wanted proportions of tokens by source; a source that is
    not named gets none until the named ones are used up. Without ``shares``
    every window mirrors the proportions of its lane. When a source runs out,
    the others keep their proportions to each other. A lane's last tokens form
    sequences whose lengths are powers of two, so nothing is padded. A NULL or
    empty text has the end token only. Repeated rows are packed each on its own,
    NULL ids and sources are kept, and an empty table has no pieces.
    """
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 4)).first()[0] or 0
    lanes = max(1, -(-size // lane_bytes))
    windows = max(1, size // lanes // window)

    def fill(key: tuple, table: pa.Table) -> pa.Table:
        lane, queues = key[0].as_py(), {}
        ids, names = table.column("ids"), table.column("source").to_pylist()
        order = np.argsort(table.column("_order").to_numpy(), kind="stable")
        for i in order:
            queues.setdefault(names[i], deque()).append(int(i))
        sources = sorted(queues, key=lambda s: (s is None, s or ""))
        n = np.array([len(x.as_py()) // 4 for x in ids], np.int64)
        totals = np.array([n[list(queues[s])].sum() for s in sources], np.int64)
        wanted = totals.astype(float) if shares is None else np.array([shares.get(s, 0.0) for s in sources], float)
        if not wanted.sum():
            wanted = totals.astype(float)
        doc_ids, used, rows, sequence = table.column("doc_id").to_pylist(), np.zeros(len(n), np.int64), [], lane << 32
        held: dict[int, memoryview] = {}
        for takes in fill_windows(totals, wanted, lane * windows, window):
            full = sum(t for _, t in takes)
            room, offset = (full if full == window else 1 << (full.bit_length() - 1)), 0
            for s, tokens in takes:
                queue = queues[sources[s]]
                while tokens:
                    i = queue[0]
                    if i not in held:
                        held[i] = memoryview(ids[i].as_py())
                    start = int(used[i])
                    part = min(tokens, int(n[i]) - start, room - offset)
                    crc = zlib.crc32(held[i][4 * start:4 * (start + part)])
                    rows.append((doc_ids[i], sources[s], start, part, crc, int(n[i]), sequence, offset))
                    used[i] += part
                    tokens, offset, full = tokens - part, offset + part, full - part
                    if used[i] == n[i]:
                        queue.popleft()
                        del held[i]
                    if offset == room and full:
                        sequence, room, offset = sequence + 1, 1 << (full.bit_length() - 1), 0
            sequence += 1
        names = [x.split()[0] for x in PIECES.split(", ")]
        columns = zip(*rows)
        return pa.table({k: pa.array(c, pa.string() if k == "source" else pa.int64()) for k, c in zip(names, columns)})

    dealt = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text",
                        F.xxhash64("doc_id", "text").alias("_order"))
    dealt = dealt.mapInArrow(tokenized(tokenizer_file), "doc_id long, source string, ids binary, _order long")
    return dealt.withColumn("_lane", F.pmod("_order", F.lit(lanes))).groupBy("_lane").applyInArrow(fill, PIECES)


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document packed into sequences, each source in proportion to its tokens."""
    return pack_table(read_table(spark, data_dir, "documents"), tokenizer_file)


def pack_table(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """:func:`pack` with the 49k word vocabulary, looked for in the folder TOKENIZER_DIR unless named."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(docs.select("doc_id", "source", "text"), file)
