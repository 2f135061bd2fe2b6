"""Main text of pages, ranked search and phrases, on small rows with odd ones among them."""

import math
import random
import re
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pytest

from streamweave.llm import collocations, queries, ranked_search
from streamweave.llm.collocations import Trie, mine_phrases
from streamweave.llm.main_text import main_text, page_text
from streamweave.llm.ranked_search import rank_documents

# An invented sentence, long enough to be main text.
LONG = "The harbour office said on Monday that the new crane would come in spring, and that work on the quay had begun."


@pytest.mark.parametrize("html, text", [
    (None, ""),
    ("", ""),
    ("<script>var a = '<p>no</p>'</script>", ""),
    ("<p>Hi &amp; bye</p>", "Hi & bye"),
    (f"<nav><a href=/>Home</a></nav><article><h1>A\n  B</h1><p>{LONG}<p>x<br>y</article><footer>f</footer>", f"A B\n{LONG}\nx y"),
    (f"<div class='menu'>Menu</div><div class=post-content><h2>T</h2><p>{LONG}</p><ul><li>one</li></ul></div><div id=comments><p>{LONG}</p></div>",
     f"T\n{LONG}\none"),
    (f"<article class='has-sidebar'><h1>T</h1><div class='ad-slot'>{LONG}</div><p>{LONG}</p><form>Join us <input></form></article>", f"T\n{LONG}"),
    (f"<table><tr><td><a href=1>Home</a> <a href=2>About</a></td><td><b>T</b><p>{LONG}</p></td></tr></table>", f"T\n{LONG}"),
    (f"<p title='a > b' hidden>secret</p><main><p>{LONG}</p><!-- no --><style>p{{}}</style></main><aside>{LONG}</aside>", LONG),
])
def test_main_text_of_layouts(html, text):
    assert page_text(html) == text


def test_main_text_keeps_every_page_and_all_of_long_ones(spark):
    html = "<body><nav>Menu</nav>" + f"<p>{LONG}</p>" * 20_000
    pages = spark.createDataFrame([(1, html, "x"), (1, html, "x"), (None, None, None)], "page_id long, html string, text string")
    got = [r[0] for r in pages.select(main_text(pages.html)).collect()]
    assert sorted(got) == ["", *["\n".join([LONG] * 20_000)] * 2]
    assert pages.limit(0).select(main_text(pages.html)).count() == 0


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").lower())


def _ranking(docs, items, count=20):
    held = [(i, Counter(_terms(t))) for i, t in docs if _terms(t)]
    n_docs, n_terms = len(held), sum(c.total() for _, c in held)
    out = set()
    for item, text in items:
        scores = []
        for doc, counts in held:
            m, score = 75 + 25 * counts.total() * n_docs // n_terms, 0
            for term in _terms(text):
                df = sum(term in c for _, c in held)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += weight * (10**9 * counts[term] // (1000 * counts[term] + 12 * m))
            scores += [(-score, doc is None, doc)] if score > 0 else []
        out |= {(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:count], 1)}
    return out


@pytest.mark.parametrize("query_terms, cells", [(1 << 16, 1 << 24), (20, 1000)])
def test_ranking_is_that_of_brute_force(spark, monkeypatch, query_terms, cells):
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", query_terms)
    monkeypatch.setattr(ranked_search, "CHUNK_CELLS", cells)
    rng = random.Random(5)
    words = ["Été", "x1", *("".join(rng.choices("abcdef", k=3)) for _ in range(60))]
    docs = [(i, "-".join(rng.choices(words, k=rng.randint(1, 60)))) for i in range(300)]
    docs += [(300, None), (301, " . "), (None, docs[0][1]), (302, docs[0][1]), (303, "abc " * 200_000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(8)] + [(8, None), (9, "unseen"), (10, "ABC abc abc")]
    # Columns named like the operator's own change nothing.
    table = spark.createDataFrame([(d, t, 1, 2, 3) for d, t in docs], "doc_id long, text string, item int, score int, n int").repartition(3)
    asked = spark.createDataFrame([(i, t, 5) for i, t in items], "item_id long, text string, doc_id int")
    got = rank_documents(table, asked).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == _ranking(docs, items)
    assert rank_documents(table.limit(0), asked).count() == rank_documents(table, asked.limit(0)).count() == 0


def test_phrases_are_those_of_the_sql(spark, monkeypatch):
    rng = random.Random(2)
    words = ["Zug", "ein", "a", "b", "c", "ß", "new", "york", "city"]
    rows = []
    for i in range(400):
        parts = [rng.choice(["new york city", "New\tYork", " ".join(rng.choices(words, k=rng.randint(1, 6)))]) for _ in range(5)]
        rows.append((i % 50, "".join(p + rng.choice([" ", ". ", "\n", "  ", ",", "\f"]) for p in parts), rng.choice(["de", "en", "en", None, "und"])))
    rows += [(1, None, "fr"), (2, "", None), (3, "e e " * 500, "fr"), (None, "only once", "es")]
    docs = spark.createDataFrame([(*r, 1, 1) for r in rows], "doc_id long, text string, lang string, f int, key int").repartition(3)
    db = duckdb.connect()
    db.register("documents", docs.select("text", "lang").toPandas())
    statement = (Path(queries.__file__).parent / "document_phrases.sql").read_text()
    expected = set(db.execute(statement).fetchall())
    assert {r[0] for r in expected} == {"de", "en", "und", "fr"}
    assert {tuple(r) for r in mine_phrases(docs).collect()} == expected
    # Several small tries give the same.
    monkeypatch.setattr(collocations, "TRIE_PHRASES", 600)
    monkeypatch.setattr(collocations, "TASK_WORDS", 100)
    assert {tuple(r) for r in mine_phrases(docs).collect()} == expected
    assert mine_phrases(docs.limit(0)).count() == 0


def test_phrases_of_a_very_long_text(spark):
    docs = spark.createDataFrame([("salt and pepper " * 100_000, None)], "text string, lang string")
    best = mine_phrases(docs, count=1).first()
    assert tuple(best) == ("und", 1, "salt and pepper", 100_000, 100_000, 100_000, 300_000, 1_000_000)


def test_trie_leads_to_one_state_for_each_phrase_and_no_other():
    rng = np.random.default_rng(1)
    phrases = rng.integers(1, 40, (500, 3)).astype(np.uint64)
    phrases[::3, 2] = 0
    phrases[::11, 1:] = 0
    trie = Trie(phrases)
    known = {tuple(p[:k]) for p in phrases.tolist() for k in (1, 2, 3)}
    asked = rng.integers(1, 45, (5000, 3)).astype(np.uint64)
    states = np.zeros(len(asked), np.int64)
    reached = {}
    for k in range(3):
        states = trie.step(states, trie.symbols(asked[:, k]))
        for state, phrase in zip(states.tolist(), asked[:, : k + 1].tolist(), strict=True):
            assert (state >= 0) == (tuple(phrase) in known)
            if state >= 0:
                assert reached.setdefault(state, phrase) == phrase
