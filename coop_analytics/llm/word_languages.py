"""Languages of the words of code-switched texts by a linear-chain conditional random field.

A word scores for each language by its affixes, its letter n-grams, and the
lexicons of frequent words. Learned transitions tie neighbours together, and
forward-backward gives every word its language probabilities. A text has the
language with the highest mean over its words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cached_property
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coop_analytics.llm.text import read_table, words

SIZE = 1 << 16
SEQUENCE = 40
#: Letters that are labelled together: longer words, as of scripts without spaces, are read piece by piece.
PIECE = 40
UNKNOWN = "und"


def letters(word: str) -> str:
    """The word in lower case with only its letters."""
    return word.lower() if word.isalpha() else "".join(c for c in word.lower() if c.isalpha())


def pieces(text: str | None) -> list[bytes]:
    """The words of ``text`` in order, long ones in pieces."""
    found = (text or "").encode().split()
    if not found or len(max(found, key=len)) <= PIECE:
        return found
    return [p for w in found for p in ([w] if len(w) <= PIECE else _cut(w.decode()))]


def _cut(word: str) -> list[bytes]:
    return [word[i:i + PIECE].encode() for i in range(0, len(word), PIECE)]


def features(word: str, lexicons: list[frozenset[str]]) -> list[int]:
    """Hashed affixes, 2-grams and 3-grams of ``word``, and the lexicons that have it."""
    marked = f"^{word}$".encode()
    found = [marked[i:i + n] for n in (2, 3) for i in range(len(marked) - n + 1)]
    found += [b"<" + marked[1:4], b">" + marked[-4:-1], b"=" + marked]
    found += [b"+%d" % i for i, known in enumerate(lexicons) if word in known]
    return [crc32(f) % SIZE for f in found]


def forward_backward(score: np.ndarray, step: np.ndarray, size: np.ndarray,
                     with_moves: bool = True) -> tuple[np.ndarray, np.ndarray | None]:
    """Probabilities (time, sequence, label) and expected transitions of sequences with ``size`` words.

    ``score`` and ``step`` are positive factors of words and of transitions.
    Without ``with_moves`` the transitions, which take the most memory, are left out.
    """
    time = len(score)
    ahead, back = np.empty_like(score), np.ones_like(score)
    ahead[0] = score[0] / score[0].sum(1, keepdims=True)
    for t in range(1, time):
        x = (ahead[t - 1] @ step) * score[t]
        ahead[t] = x / x.sum(1, keepdims=True)
    for t in range(time - 2, -1, -1):
        x = (back[t + 1] * score[t + 1]) @ step.T
        back[t] = np.where((t + 1 < size)[:, None], x / x.sum(1, keepdims=True), 1.0)
    each = ahead * back
    each /= each.sum(2, keepdims=True)
    if not with_moves:
        return each, None
    pairs = ahead[:-1, :, :, None] * step * (back[1:] * score[1:])[:, :, None, :]
    return each, pairs / np.maximum(pairs.sum((2, 3), keepdims=True), 1e-30)


class WordField:
    """A trained model: languages, lexicons, weights of features and of transitions."""

    def __init__(self, languages: list[str], lexicons: list[frozenset[str]], rounds: int = 4, seed: int = 3):
        self.languages, self.lexicons, self.rounds, self.seed = languages, lexicons, rounds, seed
        self.weights = np.zeros((SIZE, len(languages)), np.float32)
        self.steps = np.zeros((len(languages), len(languages)), np.float32)

    @cached_property
    def labeller(self) -> "Labeller":
        """Kept for all tasks of a Python worker."""
        return Labeller(self)

    def scores(self, found: list[list[int]]) -> np.ndarray:
        """Log factors of words by language; 0 for words without letters."""
        out = np.zeros((len(found), len(self.languages)), np.float32)
        full = [i for i, f in enumerate(found) if f]
        if full:
            flat = np.concatenate([found[i] for i in full])
            starts = np.cumsum([0] + [len(found[i]) for i in full[:-1]])
            out[full] = np.add.reduceat(self.weights[flat], starts)
        return out

    def fit(self, texts: list[tuple[str, list[str]]]) -> "WordField":
        """Learn from (language, words), cut into halves of sequences that switch language between them."""
        random, half = np.random.default_rng(self.seed), SEQUENCE // 2
        parts = [(self.languages.index(lang), w[i:i + half]) for lang, w in texts for i in range(0, len(w) - half + 1, half)]
        if len(parts) < 2:
            return self
        known = {w: features(letters(w), self.lexicons) if letters(w) else [] for _, p in parts for w in p}
        sums = [np.full_like(self.weights, 1e-2), np.full_like(self.steps, 1e-2)]
        for _ in range(self.rounds):
            order = random.permutation(len(parts))
            same = np.argsort([parts[i][0] for i in order[:len(order) // 2]], kind="stable")
            order = np.concatenate([order[:len(order) // 2][same], order[len(order) // 2:]])
            pairs = order[:len(order) // 2 * 2].reshape(-1, 2)
            random.shuffle(pairs)
            for at in range(0, len(pairs), 128):
                block = pairs[at:at + 128]
                found = [known[w] for a, b in block for w in parts[a][1] + parts[b][1]]
                truth = np.array([[parts[a][0]] * half + [parts[b][0]] * half for a, b in block]).T
                score = self.scores(found).reshape(len(block), SEQUENCE, -1).transpose(1, 0, 2)
                each, moves = forward_backward(*self._factors(score), np.full(len(block), SEQUENCE))
                one = np.eye(len(self.languages))
                slope = (one[truth] - each).transpose(1, 0, 2).reshape(len(found), -1)
                move = (one[truth[:-1]][..., None] * one[truth[1:]][:, :, None, :] - moves).sum((0, 1))
                flat = np.concatenate([np.array(f, np.int64) for f in found])
                back = np.repeat(np.arange(len(found)), [len(f) for f in found])
                change = np.zeros_like(self.weights)
                np.add.at(change, flat, slope[back].astype(np.float32))
                for w, g, s in ((self.weights, change, sums[0]), (self.steps, move, sums[1])):
                    s += g * g
                    w += 0.2 * g / np.sqrt(s)
        return self

    def _factors(self, score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.exp(score - score.max(2, keepdims=True)).astype(np.float64) + 1e-9, np.exp(self.steps.astype(np.float64))


class Labeller(dict):
    """Row of each word in a table of scores, filled when a word first comes up."""

    def __init__(self, field: WordField, most: int = 500_000):
        self.field, self.most, self.new = field, most, []
        self.table = np.zeros((0, len(field.languages)), np.float32)

    def __missing__(self, word: bytes) -> int:
        at = self[word] = len(self)
        self.new.append(word)
        return at

    def label(self, texts: list[list[bytes]]) -> list[tuple[str, float]]:
        """(language, mean probability) of each text."""
        if len(self) > self.most:
            self.clear()
            self.table = self.table[:0]
        size = np.array([len(t) for t in texts])
        rows = np.fromiter((self[w] for t in texts for w in t), np.int64, size.sum())
        if self.new:
            plain = [letters(w.decode()) for w in self.new]
            found = self.field.scores([features(w, self.field.lexicons) if w else [] for w in plain])
            found[[not w for w in plain]] = np.nan
            self.table, self.new = np.concatenate([self.table, found]), []
        score = self.table[rows]
        silent = np.isnan(score[:, 0])
        score[silent] = 0
        owner = np.repeat(np.arange(len(texts)), size)
        at = np.arange(len(rows)) - np.repeat(np.cumsum(size) - size, size)
        # Long texts run on in several sequences side by side.
        start = np.flatnonzero(at % SEQUENCE == 0)
        number = np.repeat(np.arange(len(start)), np.diff(np.append(start, len(rows))))
        grid = np.zeros((SEQUENCE, max(len(start), 1), score.shape[1]), np.float32)
        grid[at % SEQUENCE, number] = score
        each, _ = forward_backward(*self.field._factors(grid), np.bincount(number, minlength=grid.shape[1]), False)
        each = each[at % SEQUENCE, number] * ~silent[:, None]
        total = np.stack([np.bincount(owner, each[:, k], len(texts)) for k in range(each.shape[1])], 1)
        spoken = np.bincount(owner, ~silent, len(texts))
        best = total.argmax(1)
        return [(self.field.languages[b], float(min(1.0, total[i, b] / n))) if n else (UNKNOWN, 0.0)
                for i, (b, n) in enumerate(zip(best, spoken))]


def train(docs: DataFrame, per_language: int = 600, most_words: int = 200, seed: int = 3) -> WordField:
    """Fit on about ``per_language`` random rows (text, lang) of each language, up to ``most_words`` words of each."""
    docs = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r.lang: r.n for r in docs.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = docs.sampleBy("lang", {k: min(1.0, per_language / n) for k, n in sizes.items()}, seed)
    w = words(F.col("text"))
    begin = F.greatest(F.lit(1), F.floor(F.rand(seed) * (F.size("w") - most_words)).cast("int"))
    sample = rows.select("lang", w.alias("w")).select("lang", F.slice("w", begin, most_words).alias("w")).collect()
    languages, seen = sorted(sizes), {k: Counter() for k in sizes}
    for r in sample:
        seen[r.lang].update(filter(None, map(letters, r.w)))
    lexicons = [frozenset(w for w, _ in seen[k].most_common(200)) for k in languages]
    return WordField(languages, lexicons).fit([(r.lang, [p.decode() for p in pieces(" ".join(r.w))]) for r in sample])


def identify(docs: DataFrame, field: WordField) -> DataFrame:
    """(doc_id, lang_pred, score) of every row of ``docs`` (doc_id, text).

    Whole texts are read. A text without letters, and every text if no language
    was learned, is 'und' with score 0. Equal texts get equal results; ties go to
    the first language by name.
    """
    sent = docs.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            found = sent.value.labeller.label(texts) if sent.value.languages else [(UNKNOWN, 0.0)] * len(ids)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=["doc_id", "lang_pred", "score"])

        ids, texts, n = [], [], 0
        for batch in batches:
            for i, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids.append(i)
                texts.append(pieces(text.as_py()))
                n += len(texts[-1])
                if n > 200_000:
                    yield flush()
                    ids, texts, n = [], [], 0
        if ids:
            yield flush()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned without the quarter that is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify(docs, train(docs.where(~held_out).select("text", "lang")))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
