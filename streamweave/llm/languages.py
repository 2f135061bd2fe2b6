"""Find the languages of texts that may mix several.

Every language has a distribution over byte trigrams, learned from labelled texts. A text
is seen as a mixture: expectation-maximisation estimates the proportions under which its
trigrams are most likely. More languages always fit a little better, so each one has to
raise the likelihood by more than a penalty to be part of the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamweave.llm.texts import _LOWER, mix, text_slices
from streamweave.session import use_small_batches

FEATURES = 1 << 15
UNKNOWN = "und"


def _trigrams(data: np.ndarray) -> np.ndarray:
    """The hashed trigram that starts at each byte; the last two have none."""
    folded = _LOWER.astype(np.uint64)[data]
    joined = folded[:-2] | folded[1:-1] << np.uint64(8) | folded[2:] << np.uint64(16)
    return (mix(joined + np.uint64(1)) % np.uint64(FEATURES)).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """languages[i] has trigram probabilities likelihood[:, i] and the share prior[i] of texts."""

    languages: list[str]
    likelihood: np.ndarray
    prior: np.ndarray

    def mixture(self, grams: np.ndarray, penalty: float) -> np.ndarray:
        """Proportions of the languages in a text, 0 for those that don't earn their penalty."""
        counts = np.bincount(grams, minlength=1)
        seen = np.flatnonzero(counts)
        counts, chances = counts[seen].astype(float), self.likelihood[seen]
        total = counts.sum()
        cost = penalty * total + np.log(total + 1)
        alone = counts @ np.log(chances) + np.log(self.prior)
        chosen, best = [int(alone.argmax())], float(alone.max())
        shares = np.ones(1)
        others = [i for i in range(len(self.languages)) if i not in chosen]
        # By concavity no mixture gains more than its steepest direction promises.
        steepest = (counts @ (chances / chances[:, chosen])).max() - total
        if steepest <= cost or self._fit(counts, chances)[0] - best <= cost:
            others = []
        while others:
            tries = [(*self._fit(counts, chances[:, [*chosen, i]]), i) for i in others]
            value, fitted, new = max(tries, key=lambda x: x[0])
            if value - best <= cost:
                break
            chosen, best, shares = [*chosen, new], value, fitted
            others.remove(new)
        result = np.zeros(len(self.languages))
        result[chosen] = shares
        return result

    @staticmethod
    def _fit(counts: np.ndarray, chances: np.ndarray, rounds: int = 25) -> tuple[float, np.ndarray]:
        shares = np.full(chances.shape[1], 1 / chances.shape[1])
        for _ in range(rounds):
            shares = shares * (chances.T @ (counts / (chances @ shares))) / counts.sum()
        return float(counts @ np.log(chances @ shares)), shares


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from all rows with a text and a language.

    Counts are summed where the texts lie; what reaches the driver is `FEATURES` counts a
    language. Without labelled rows the model knows no language and finds none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for batch in batches:
            names = batch.column(1).to_pylist()
            for start, stop, data, offsets in text_slices(batch.column(0)):
                grams = _trigrams(data) if len(data) > 2 else np.zeros(0, np.int64)
                for i in range(start, stop):
                    a, b = offsets[i - start], offsets[i - start + 1] - 2
                    if b > a:
                        known = sums.setdefault(names[i], np.zeros(FEATURES, np.int64))
                        known += np.bincount(grams[a:b], minlength=FEATURES)
                        texts[names[i]] = texts.get(names[i], 0) + 1
        for name, known in sums.items():
            seen = np.append(np.flatnonzero(known), -1)  # -1: the number of texts
            values = np.append(known, texts[name])[seen]
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen)), pa.array(seen), pa.array(values)], ["lang", "gram", "n"])

    use_small_batches(docs.sparkSession)
    rows = (
        docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
        .where("text is not null and lang is not null").mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    )
    names = rows["lang"].to_numpy()
    languages = sorted(set(names.tolist()))
    counts = np.zeros((FEATURES, len(languages)))
    texts = np.zeros(len(languages))
    column, gram, n = np.searchsorted(languages, names) if languages else names, rows["gram"].to_numpy(), rows["n"].to_numpy()
    texts[column[gram < 0].astype(int)] = n[gram < 0]
    counts[gram[gram >= 0], column[gram >= 0].astype(int)] = n[gram >= 0]
    # Half a sighting spread over all trigrams, by their frequency in all languages.
    spread = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + FEATURES)
    likelihood = (counts + 0.001 * counts.sum(axis=0) * spread + spread) / (1.001 * counts.sum(axis=0) + 1)
    return LanguageModel(languages, likelihood, texts / max(texts.sum(), 1))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                       penalty: float = 0.02) -> DataFrame:
    """`docs` with lang_pred, its share `score` (0 to 1), and all `shares` by language.

    lang_pred is the language with the largest share. A text that is null or has no
    letter, or any text if the model knows no language, gets `und`, 0 and no shares.
    Whole texts are read. Columns of `docs` with the new names are replaced; a row of
    `docs` gives one row. `penalty` is the log-likelihood for each trigram of the text that
    a further language has to gain.
    """
    use_small_batches(docs.sparkSession)
    added = ["lang_pred", "score", "shares"]
    kept = docs.drop(*(c for c in docs.columns if c.lower() in added))
    place = kept.columns.index(text_col)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, data, offsets in text_slices(batch.column(place)):
                grams = _trigrams(data) if len(data) > 2 else np.zeros(0, np.int64)
                letters = np.concatenate([[0], np.cumsum((_LOWER[data] >= 97) & (_LOWER[data] <= 122))])
                names, scores, shares = [], [], []
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                    has_letter = letters[b] > letters[a] or any(map(str.isalpha, data[a:b].tobytes().decode("utf-8", "replace")))
                    if not has_letter or not model.languages:
                        names.append(UNKNOWN), scores.append(0.0), shares.append([])
                        continue
                    part = model.mixture(grams[a : b - 2], penalty) if b - a > 2 else model.prior
                    top = int(part.argmax())
                    names.append(model.languages[top]), scores.append(min(1.0, float(part[top])))
                    shares.append([(model.languages[i], float(part[i])) for i in np.flatnonzero(part)])
                rows = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                     pa.array(shares, pa.map_(pa.string(), pa.float64()))], [*batch.schema.names, *added])

    new = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
           T.StructField("shares", T.MapType(T.StringType(), T.DoubleType()))]
    return kept.mapInArrow(read, T.StructType([*kept.schema.fields, *new]))
