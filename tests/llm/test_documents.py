"""Operators on documents against brute force, on small rows with odd ones among them."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamweave.llm import repeated_passages
from streamweave.llm.languages import identify_languages, learn_languages
from streamweave.llm.line_templates import drop_repeated_lines
from streamweave.llm.packing import first_fit, pack_documents
from streamweave.llm.queries import WORD_COUNT, tokenizer_path
from streamweave.llm.repeated_passages import remove_repeats
from streamweave.llm.source_mix import mix_sources
from streamweave.llm.suffixes import suffix_order

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node long, mark string"


def _words(rng, n):
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, near copies, a shared passage, repeats within a text, odd ones."""
    rng = random.Random(3)
    base, passage = _words(rng, 120), " ".join(_words(rng, 90))
    out = [None, "", " \n ", "One", "one", "a b c d e", "A B C D E", "1 2 3", "z" * 3000, "é" * 300]
    for changes in range(0, 14):
        copy = list(base)
        for at in rng.sample(range(len(copy)), changes // 2):
            copy[at] = "changed"
        out.append(" ".join(copy))
    out += [" ".join(_words(rng, 30)) + " " + passage + " " + " ".join(_words(rng, 30)) for _ in range(6)]
    out += [" ".join(_words(rng, rng.randint(5, 200))) for _ in range(12)]
    out += [out[-1], passage + "\n" + passage]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, "ab"[i % 2] if i % 7 else None, 1, 5, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.mark.parametrize("crowd", [512, 2])
def test_repeats_are_those_of_brute_force(docs, texts, crowd, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SORTED_SECTIONS", crowd)
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + 400] for b in raw for i in range(len(b) - 399))
    got = {r.doc_id: r for r in remove_repeats(docs).collect()}
    assert len(got) == len(texts)
    for i, b in enumerate(raw):
        gone = np.zeros(len(b), bool)
        for s in range(len(b) - 399):
            if seen[b[s : s + 400]] > 1:
                gone[s : s + 400] = True
        kept = np.frombuffer(b, np.uint8)[~gone].tobytes()
        assert (got[i].n_bytes, got[i].n_removed, got[i].kept_sha256) == (len(b), gone.sum(), hashlib.sha256(kept).hexdigest())
        assert got[i].kept_text == kept.decode("utf-8", "ignore")
        assert got[i].n_spans == (np.diff(gone.astype(int), prepend=0) == 1).sum()


@pytest.mark.parametrize("letters", [1, 2, 20])
def test_suffixes_stand_in_order(letters):
    rng = np.random.default_rng(letters)
    data = (rng.integers(0, letters, 1500) + 97).astype(np.uint8)
    wanted = np.arange(1500) < 1450
    order = suffix_order(data, wanted, 50)
    keys = [data[i : i + 50].tobytes() for i in order[wanted[order]]]
    assert len(keys) == 1450 and keys == sorted(keys)


def test_packing_round_trip(docs, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    rows = pack_documents(docs, tokenizer_path(), length=64).toPandas()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = rows[rows.doc_id == i].sort_values("start")
        assert own.length.sum() == len(ids) and (own.doc_tokens == len(ids)).all()
        assert [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 64


def test_first_fit_takes_the_first_bin_with_room():
    bins, offsets = first_fit([7, 6, 3, 3, 2, 1], 10)
    assert bins.tolist() == [0, 1, 0, 1, 2, 1] and offsets.tolist() == [0, 0, 7, 6, 0, 9]


def test_mix_meets_its_targets(docs):
    rows = mix_sources(docs, WORD_COUNT).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    sums = rows.groupby("source", dropna=False).agg(
        size=("size", "sum"), source_size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert len(rows) == docs.count() and (rows.taken <= 2 * rows["size"]).all()
    assert (sums["size"] == sums.source_size).all() and abs(sums.target.sum() - 1.5 * sums["size"].sum()) < 1e-6
    assert (sums.target <= 2 * sums["size"] + 1e-9).all() and (abs(sums.taken - sums.target) <= 8).all()


def test_small_sources_meet_their_targets_beside_a_large_one(spark):
    rows = [(i, "large", 10**7) for i in range(300)] + [(1000 + i, f"small {i // 2}", 5 + 400 * (i % 7)) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words long")
    got = mix_sources(docs, "words").join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(
        F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()
    assert len(got) == 31 and all(abs(r.taken - r.target) <= 2 + 0.05 * r.target for r in got)


def test_repeated_lines_stay_once(spark):
    """Invented lines; the counter in the footer is a variable field."""
    rows = [(i, f"text number {'abcdefghijkl'[i]} alone\nPage {i} of 12\n", 0) for i in range(12)] + [(12, None, 0), (13, "", 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_lines int")
    got = {r.doc_id: r for r in drop_repeated_lines(frame).collect()}
    assert got[0].text == rows[0][1] and got[12].text is None and got[13].text == ""
    assert all(got[i].text == rows[i][1].split("\n")[0] + "\n" and got[i].n_dropped == 1 for i in range(1, 12))


def test_repeated_lines_may_vary_anywhere(spark):
    """Invented lines that differ in the first words, in several places, or are short; unlike ones stay."""
    rng = random.Random(4)
    names, long, other = _words(rng, 36), _words(rng, 60), [_words(rng, 20) for _ in range(12)]
    rows = []
    for i in range(12):
        spread = list(long)
        for at, name in zip((1, 27, 55), names[3 * i :], strict=False):
            spread[at] = name
        rows.append((i, "\n".join([" ".join(spread), f"{names[i]} wrote this short note", " ".join(other[i]), f"see {names[i]}"])))
    got = {r.doc_id: r for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0].text == rows[0][1]
    assert all(got[i].text == "\n".join(rows[i][1].split("\n")[2:]) for i in range(1, 12))


def test_languages_of_held_out_documents(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    model = learn_languages(rows.where("doc_id % 3 <> 1"))
    got = identify_languages(rows.where("doc_id % 3 = 1"), model).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert got > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("12 !",), ("x",)], "text string")
    assert [r.lang_pred == "und" for r in identify_languages(odd, model).collect()] == [True, True, True, False]
    none = learn_languages(rows.limit(0))
    assert {r.lang_pred for r in identify_languages(odd, none).collect()} == {"und"}


def test_a_text_in_two_languages_has_both(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    model = learn_languages(rows)
    long = rows.where("length(text) > 1500 and lang in ('en', 'de')").groupBy("lang").agg(F.min_by("text", "doc_id").alias("text"))
    both = long.agg(F.array_join(F.collect_list(F.substring("text", 1, 1500)), "\n").alias("text"))
    assert set(identify_languages(both, model).first().shares) == {"en", "de"}
