"""Stages of the corpus pipeline on small invented rows, odd ones among them."""

import random

import pytest

import corpus_pipeline
from streamweave.llm.line_templates import drop_repeated_lines

# Columns named like those that the stages work with.
OWN_NAMES = "gone long, mark long, times long, size long, component_id long, found long, taken long"


def _frame(spark, rows):
    extra = [7] * len(OWN_NAMES.split(", "))
    return spark.createDataFrame([(*row, "en", "web", 1, *extra) for row in rows],
                                 f"doc_id long, text string, lang string, source string, n_chars long, {OWN_NAMES}")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    return [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(6)]


def test_one_document_of_each_group_stays(spark, texts):
    a, b, c, *_ = texts
    docs = _frame(spark, [(1, a), (1, a), (2, a), (3, a + " end"), (4, b), (None, c), (None, None), (5, None), (6, "")])
    left = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert left.columns == docs.columns and left.where("mark <> 7 or gone <> 7").isEmpty()
    assert sorted(((r.doc_id or 0, r.text or "") for r in left.collect())) == sorted([(1, a), (4, b), (0, c), (0, ""), (5, ""), (6, "")])


def test_mix_takes_whole_rows(spark, texts):
    docs = _frame(spark, [*enumerate(texts), (None, texts[0]), (90, None), (91, "")])
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    taken = [r.doc_id for r in mixed.collect()]
    assert 7 <= len(taken) <= 14 and None in taken and max(map(taken.count, taken)) <= 2
    assert not {90, 91} & set(taken)


def test_line_templates_leave_other_columns_alone(spark):
    docs = _frame(spark, [(i, "All rights are reserved\nown " + "x" * (i + 1)) for i in range(12)])
    got = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    assert got[0].n_dropped == 0 and all(got[i].text == "own " + "x" * (i + 1) and got[i].gone == 7 for i in range(1, 12))


def test_empty_tables_pass_every_stage_before_packing(spark):
    docs = _frame(spark, [(1, "a")]).limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, "")
        assert left.columns == docs.columns and left.count() == 0
