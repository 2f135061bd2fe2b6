"""Find phrases of two or three words that occur together more often than their parts do.

Runs of words are counted level by level. A run of k words is counted only where both runs
of k-1 words in it may be frequent, which a bitmap of bounded size tells; it lets some rare
ones through, but stops no frequent one. These counts are keyed by 64-bit hashes and say
which phrases can be among the best of their language.

These phrases and their parts then go into a double-array trie, which is broadcast in
blocks of bounded size. Every task advances the trie's states for all words of its texts at
once, counts the states it reaches, and the sums over all tasks give the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamweave.llm.bitmaps import bitmap_of, may_be_in
from streamweave.llm.storage import stored
from streamweave.llm.texts import mix, text_slices, word_hashes, word_spans

# Bytes that end a piece of text, and those that separate words.
ENDS_PIECE = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\v\f\r", np.uint8))
BETWEEN_WORDS = ENDS_PIECE | np.isin(np.arange(256), np.frombuffer(b" \t", np.uint8))
# Words of text counted at once in a task, and phrases of a trie at most.
TASK_WORDS = 1 << 21
TRIE_PHRASES = 1 << 17
RANKED_SHARES = 256
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Keys of runs, from the keys of the two runs in them that are one word shorter."""
    return mix(left * _STEP + right)


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Arrays of the words of (language, text): language, hash, whether the next word follows in the same piece, start, end; and all bytes."""
    for batch in batches:
        languages = batch.column(0).to_numpy().view(np.uint64)
        for first, _, data, offsets in text_slices(batch.column(1)):
            row, word = word_hashes(data, offsets, BETWEEN_WORDS)
            starts, ends = word_spans(data, offsets, BETWEEN_WORDS)
            breaks = np.concatenate([np.zeros(1, np.int64), np.cumsum(ENDS_PIECE[data])])
            follows = np.zeros(len(row), bool)
            follows[:-1] = (row[1:] == row[:-1]) & (breaks[starts[1:]] == breaks[ends[:-1]])
            yield languages[first + row], word, follows, starts, ends, data


def _run_counts(bitmaps: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(left, right, f) of runs with one word more than there are bitmaps.

    left and right are the keys of the shorter runs in them, or the language and the word.
    """
    def counted(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        left, right = (np.concatenate(side) for side in zip(*parts, strict=True))
        _, at, f = np.unique(_pair(left, right), return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(left[at].view(np.int64)), pa.array(right[at].view(np.int64)), pa.array(f)], ["left", "right", "f"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for left, right, follows, *_ in _words(batches):
            runs = np.ones(len(left), bool)
            for bitmap in bitmaps:
                keys = _pair(left, right)
                runs &= may_be_in(bitmap, keys)
                left, right, runs = keys[:-1], keys[1:], runs[:-1] & runs[1:] & follows[: max(0, len(runs) - 1)]
            parts.append((left[runs], right[runs]))
            held += len(parts[-1][0])
            if held >= TASK_WORDS:
                yield counted(parts)
                parts, held = [], 0
        if parts:
            yield counted(parts)

    return read


def _counted_runs(texts: DataFrame, bitmaps: list[np.ndarray], least: int, name: str) -> DataFrame:
    """(left, right, f, key) of the runs that occur `least` times."""
    counts = texts.select("language", "text").mapInArrow(_run_counts(bitmaps), "left long, right long, f long")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = _pair(*(batch.column(side).to_numpy().view(np.uint64) for side in ("left", "right")))
            yield batch.append_column("key", pa.array(key.view(np.int64)))

    summed = counts.groupBy("left", "right").agg(F.sum("f").alias("f")).where(F.col("f") >= least)
    return stored(summed.mapInArrow(keyed, "left long, right long, f long, key long"), name)


def _score(a: str, left: str, right: str) -> Column:
    """floor(1000000 a a / (left right)), exact beyond 64 bits."""
    a, left, right = (F.col(c).cast("decimal(38,0)") for c in (a, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(38,0)") * a * a, left * right)


class Trie:
    """A double-array trie: from state s, word w leads to state base[s] + w if that one's parent is s.

    Phrases are given as rows of word keys, 0 after their end. State 0 is the root.
    """

    def __init__(self, phrases: np.ndarray):
        self.words = np.unique(phrases[phrases != 0])
        symbols = np.where(phrases != 0, np.searchsorted(self.words, phrases) + 1, 0)
        size = len(self.words) + 1
        self.base, self.parent = np.zeros(size, np.int64), np.full(size, -1)
        self.parent[0] = 0
        self.ends = np.zeros(len(phrases), np.int64)
        for level in range(phrases.shape[1]):
            rows = np.flatnonzero(symbols[:, level])
            steps, at = np.unique(self.ends[rows] * (len(self.words) + 1) + symbols[rows, level], return_inverse=True)
            state, symbol = np.divmod(steps, len(self.words) + 1)
            if level:
                self._place(state, symbol)
            to = self.base[state] + symbol
            self.parent[to] = state
            self.ends[rows] = to[at]

    def _grow(self, room: int) -> None:
        self.base, self.parent = np.pad(self.base, (0, room)), np.pad(self.parent, (0, room), constant_values=-1)

    def _place(self, state: np.ndarray, symbol: np.ndarray) -> None:
        """Give every state a base so that its words lead to free states; first the states with most words."""
        free = len(self.parent)
        self._grow(len(state) + len(self.words))
        heads = np.flatnonzero(np.diff(state, prepend=-1))
        sizes = np.diff(heads, append=len(state))
        for i in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)].tolist():
            own = symbol[heads[i] : heads[i] + sizes[i]]
            own = own - own[0]
            while True:
                if free + own[-1] >= len(self.parent):
                    self._grow(len(self.parent))
                if (self.parent[free + own] == -1).all():
                    break
                free += 1
            self.base[state[heads[i]]] = free - symbol[heads[i]]
            self.parent[free + own] = state[heads[i]]
        single = heads[sizes == 1]
        self._grow(max(0, len(single) - np.count_nonzero(self.parent == -1)))
        self.base[state[single]] = np.flatnonzero(self.parent == -1)[: len(single)] - symbol[single]

    def symbols(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of words; 0 for those in no phrase."""
        at = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        return np.where(self.words[at] == keys, at + 1, 0)

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The next states; -1 where no phrase goes on."""
        to = self.base[states] + symbols
        inside = (states >= 0) & (symbols > 0) & (to >= 0) & (to < len(self.parent))
        to = np.where(inside, to, 0)
        return np.where(inside & (self.parent[to] == states), to, -1)


def _state_counts(trie: Trie, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(state, f, phrase) of the states that a task's texts reach."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(trie.parent), np.int64)
        phrases: dict[int, str] = {}
        for language, word, follows, starts, ends, data in _words(batches):
            symbols = trie.symbols(_pair(language, word))
            at, states = np.arange(len(word)), np.zeros(len(word), np.int64)
            for size in range(1, longest + 1):
                states = trie.step(states, symbols[at + size - 1])
                at, states = at[states >= 0], states[states >= 0]
                found = np.bincount(states, minlength=len(counts))
                new = np.zeros(len(counts), np.int64)
                new[states] = at
                for state in np.flatnonzero((found > 0) & (counts == 0)).tolist():
                    words = (data[starts[i] : ends[i]].tobytes() for i in range(new[state], new[state] + size))
                    phrases[state] = b" ".join(words).lower().decode()
                counts += found
                on = follows[at + size - 1]
                at, states = at[on], states[on]
        reached = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(reached), pa.array(counts[reached]), pa.array([phrases[s] for s in reached.tolist()], pa.string())], ["state", "f", "phrase"])

    return read


def _best_by_hash(words: DataFrame, pairs: DataFrame, triples: DataFrame, count: int, inside_share: int) -> DataFrame:
    """(language, w1, w2, w3) of phrases that may be among the best of their language; w3 is 0 in pairs."""
    left = words.select(F.col("key").alias("left"), F.col("left").alias("language"), F.col("f").alias("f_left"))
    right = words.select(F.col("key").alias("right"), F.col("f").alias("f_right"))
    pairs = stored(pairs.join(left, "left").join(right, "right"), "counted-pairs")
    longer = triples.select(F.explode(F.array("left", "right")).alias("key"), "f").groupBy("key").agg(F.max("f").alias("f_longer"))
    kept = pairs.join(longer, "key", "left").where(F.col("f_longer").isNull() | (100 * F.col("f_longer") < inside_share * F.col("f")))
    head = pairs.select(F.col("key").alias("left"), "language", F.col("left").alias("w1"), F.col("right").alias("w2"), F.col("f").alias("f_12"), F.col("f_left").alias("f_1"))
    tail = pairs.select(F.col("key").alias("right"), F.col("right").alias("w3"), F.col("f").alias("f_23"), F.col("f_right").alias("f_3"))
    scored = kept.select("language", F.col("left").alias("w1"), F.col("right").alias("w2"), F.lit(0).cast("long").alias("w3"), "f", _score("f", "f_left", "f_right").alias("score"))
    scored = scored.unionByName(triples.join(head, "left").join(tail, "right").select(
        "language", "w1", "w2", "w3", "f", F.least(_score("f", "f_1", "f_23"), _score("f", "f_12", "f_3")).alias("score")))
    # A language's best are among the best of its shares, so that no task sorts a whole language.
    share = F.pmod(F.xxhash64("w1", "w2", "w3"), F.lit(RANKED_SHARES))
    for groups in (["language", share], ["language"]):
        order = Window.partitionBy(*groups).orderBy(F.desc("score"), F.desc("f"))
        scored = scored.withColumn("place", F.rank().over(order)).where(F.col("place") <= count).drop("place")
    return scored.select("language", "w1", "w2", "w3")


def _counted(texts: DataFrame, asked: pa.Table) -> DataFrame:
    """(language, phrase, a, l, r, score) of a bounded number of phrases."""
    spark = texts.sparkSession
    whole = np.stack([asked[w].to_numpy().view(np.uint64) for w in ("w1", "w2", "w3")], axis=1)
    none = np.zeros(len(whole), np.uint64)
    w1, w2, w3 = whole.T
    three = w3 != 0
    heads, tails = np.stack([w1, none, none], 1), np.stack([w2, w3, none], 1)  # cut after the first word
    heads2, tails2 = np.stack([w1, w2, none], 1)[three], np.stack([w3, none, none], 1)[three]
    trie = Trie(np.concatenate([whole, heads, tails, heads2, tails2]))
    n, m = len(whole), len(heads2)
    state, left, right, left2, right2 = np.split(trie.ends, np.cumsum([n, n, n, m]))
    language = asked["language"].combine_chunks()
    cuts = spark.createDataFrame(pa.table({
        "language": pa.concat_arrays([language, language.filter(pa.array(three))]), "state": np.concatenate([state, state[three]]), "k": np.repeat([1, 2], [n, m]),
        "left": np.concatenate([left, left2]), "right": np.concatenate([right, right2])}))
    counts = stored(texts.select("language", "text").mapInArrow(_state_counts(trie, 3), "state long, f long, phrase string")
                    .groupBy("state").agg(F.sum("f").alias("f"), F.min("phrase").alias("phrase")), "phrase-counts")
    found = cuts.join(counts.select("state", "phrase", F.col("f").alias("a")), "state")
    for side, name in (("left", "l"), ("right", "r")):
        found = found.join(counts.select(F.col("state").alias(side), F.col("f").alias(name)), side)
    cut = F.min(F.struct(_score("a", "l", "r").alias("score"), "k", "l", "r")).alias("cut")
    return found.groupBy("language", "phrase", "a").agg(cut).select("language", "phrase", "a", "cut.l", "cut.r", "cut.score")


def mine_phrases(docs: DataFrame, count: int = 2000, least: int = 10, inside_share: int = 50, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of the `count` best phrases of every language.

    Words are runs of anything but spaces and tabs, A-Z in lower case, and a phrase lies within
    a piece of text between marks `.,;:!?` and line ends. A phrase of two or three words that
    occurs a >= `least` times is cut in two where a*a / (l*r) is least, l and r being how often
    the parts occur; its score is a million times that. It is left out if a longer phrase around it
    occurs `inside_share` percent as often. Equal scores rank by `a`, then by the phrase.
    n is the number of words in the language, `und` where it is null. Null texts are empty;
    every row counts, repeated ones too. Other columns are not looked at.
    """
    lang = F.coalesce(F.col(lang_col), F.lit("und"))
    texts = docs.select(F.xxhash64(lang).alias("language"), F.col(text_col).alias("text"), lang.alias("lang"))
    words = _counted_runs(texts, [], 1, "words")
    frequent = words.where(F.col("f") >= least)
    bitmaps = [bitmap_of(frequent)]
    pairs = _counted_runs(texts, bitmaps, least, "pairs")
    triples = _counted_runs(texts, [*bitmaps, bitmap_of(pairs)], least, "triples")
    asked = stored(_best_by_hash(frequent, pairs, triples, count, inside_share), "best-phrases")
    blocks = -(-asked.count() // TRIE_PHRASES)
    found = docs.sparkSession.createDataFrame([], "language long, phrase string, a long, l long, r long, score long")
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("w1", "w2", "w3"), F.lit(blocks)) == block).toArrow()
        found = found.unionByName(_counted(texts, part)) if part.num_rows else found
    order = Window.partitionBy("language").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= count)
    totals = words.groupBy(F.col("left").alias("language")).agg(F.sum("f").alias("n"))
    names = texts.select("language", "lang").distinct()
    return ranked.join(totals, "language").join(names, "language").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
