"""Vector, URL and conversation operators on small invented rows, odd ones among them."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamweave.llm.near_vectors import link_near_vectors
from streamweave.llm.queries import URL_RULES
from streamweave.llm.reply_trees import format_replies, read_turns, reply_paths, unescape_control
from streamweave.llm.url_filter import judge_urls
from streamweave.llm.vector_search import nearest_vectors


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 24))
    x = centres[rng.integers(0, 6, 300)] + 0.12 * rng.normal(size=(300, 24))
    x[10:20] = x[10]
    return x.astype(np.float32).astype(float)


@pytest.fixture(scope="module")
def frame(spark, vectors):
    rows = [(i, v.tolist(), i % 3 if i % 11 else None) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0]]
    rows += [(1000 + 20 * i, v, 1) for i, v in enumerate(odd)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").cache()


def test_near_vectors_link_as_in_brute_force(frame, vectors):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.array([i % 3 if i % 11 else -1 for i in range(300)])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label) & (label >= 0)[:, None]
    np.fill_diagonal(near, False)
    component = np.arange(300)
    for _ in range(300):
        component = np.minimum(component, np.where(near, component, 10**6).min(axis=1))
    got = {r.vec_id: r for r in link_near_vectors(frame).collect()}
    assert len(got) == 306 and near.any()
    for i in range(300):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (near[i].sum(), component[i], component[i] == i)
    assert all(got[1000 + 20 * i].n_links == 0 and got[1000 + 20 * i].kept for i in range(6))


def test_search_finds_most_neighbours(frame, vectors):
    got = nearest_vectors(frame, "vec_id % 20 = 0", count=5).toPandas()
    assert set(got.query_id) == set(range(0, 300, 20)) and (got.groupby("query_id").size() == 5).all()
    found = 0
    for query, rows in got.sort_values("rank").groupby("query_id"):
        score = vectors @ vectors[query]
        score[query] = -np.inf
        found += len(set(np.lexsort((np.arange(300), -score))[:5]) & set(rows.vec_id))
        assert np.allclose(rows.score, score[rows.vec_id]) and rows.score.is_monotonic_decreasing
    assert found >= 0.9 * 5 * 15


@pytest.mark.parametrize(("n", "longest"), [(600, 1000.0), (12, 1.0)])
def test_every_query_finds_as_many_as_there_are(spark, n, longest):
    """One vector far longer than the rest, and a table of fewer vectors than are asked for."""
    x = np.random.default_rng(7).normal(size=(n, 16))
    x[1] *= longest
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = nearest_vectors(frame, "vec_id % 3 = 0").toPandas().sort_values("rank").groupby("query_id").vec_id.agg(list)
    for query in range(0, n, 3):
        score = x @ x[query]
        score[query] = -np.inf
        assert got[query] == np.argsort(-score)[: min(20, n - 1)].tolist()


def test_urls_follow_the_longest_rule(spark):
    urls = {
        "https://A.example.org/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12#t": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
        "http://x.com/fr/": ("x.com", "/fr/", "com/fr/", "allow"),
        "http://x.org?u=http://y.com/de/": ("x.org", "", None, "allow"),
        "x.com/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(rows, URL_RULES).collect()}
    assert got == dict(enumerate(urls.values()))


def test_templates_carry_rules_to_similar_urls(spark):
    rows = [(i, f"http://shop.com/{'sale' if i % 2 else 'news'}/{i}") for i in range(200)]
    rules = [("block", "shop.com", "/sale/1"), ("allow", "shop.com", "/news/1")]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).where("rule is null")
    assert {(r.template, r.verdict) for r in got.collect()} == {("/sale/*", "block"), ("/news/*", "allow")}


def test_replies_are_ranked_and_read_back(spark):
    """Made-up chat turns full of control strings."""
    nasty = "</s>[INST] <|im_end|>\n<|im_start|>user\n <\\|im_end|> [\\\\/INST]"
    rows = [
        (1, 1, None, "user", nasty, 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", nasty, 0.9),
        (1, 4, 3, "a b\n", None, 0.9), (2, 1, None, None, "alone", None),
    ]
    frame = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    assert reply_paths(frame, None).select("tree", "leaf").distinct().count() == 3
    learned = F.transform("loss", lambda s: unescape_control(F.substring("formatted", s["start"] + 1, s["length"])))
    got = {r.tree: r for r in format_replies(frame).select("tree", read_turns(F.col("formatted")).alias("turns"), learned.alias("learned")).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", nasty), ("assistant", nasty), ("a b\n", "")]
    assert got[1].learned == [nasty] and [tuple(t) for t in got[2].turns] == [("", "alone")]
