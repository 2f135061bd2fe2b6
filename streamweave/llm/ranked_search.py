"""Rank documents for text queries by their terms, skipping blocks of documents by exact bounds.

Documents are read in chunks. In each, a term's posting list is split into blocks of
similar documents, and a block's summary holds, for every term of the queries that open
the list, the greatest value among its documents. The summary's score for a query is therefore at least that of any document
in the block, so a block is skipped only if its summary stays below the score that the
query's last place is known to need. Lists whose terms together can't reach that score
aren't opened: a document that belongs among the best also stands in another list.

A first search through a few documents finds scores to start from. They change how much
is skipped, not what is found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamweave.llm.storage import stored
from streamweave.llm.texts import text_slices, word_hashes

# Terms are runs of letters, digits and all characters beyond ASCII.
_BYTES = np.arange(256)
BETWEEN_TERMS = (_BYTES < 128) & ~np.isin(_BYTES, np.frombuffer(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8))
# Distinct query terms searched at once, and cells of a chunk's table of documents by terms.
QUERY_TERMS = 1 << 16
CHUNK_CELLS = 1 << 24
BLOCK_DOCS = 64
# One document of so many gives the scores to start from.
FIRST_SHARE = 64


def _query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(item, term, repeats) of every query; rows that share an id are one query."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, _, data, offsets in text_slices(batch.column(1)):
                row, term = word_hashes(data, offsets, BETWEEN_TERMS)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(start + row)), pa.array(term.view(np.int64))], ["item", "term"])

    id_type = queries.schema[id_col].dataType.simpleString()
    terms = queries.select(id_col, text_col).mapInArrow(read, f"item {id_type}, term long")
    return terms.groupBy("item", "term").agg(F.count("*").alias("repeats"))


def _counted_terms(docs: DataFrame, id_col: str, text_col: str, wanted: np.ndarray) -> DataFrame:
    """(id, n, terms, counts) of every document with terms: n of them all, and which of the wanted it has how often."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, data, offsets in text_slices(batch.column(1)):
                row, term = word_hashes(data, offsets, BETWEEN_TERMS)
                n = np.bincount(row, minlength=stop - start)
                at = np.minimum(np.searchsorted(wanted, term), len(wanted) - 1)
                hit = wanted[at] == term
                cell, counts = np.unique(row[hit] * len(wanted) + at[hit], return_counts=True)
                ends = np.searchsorted(cell, np.arange(stop - start + 1) * len(wanted)).astype(np.int32)
                own = pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, stop - start), pa.array(n, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array((cell % len(wanted)).astype(np.int32))),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(counts.astype(np.int32)))], ["id", "n", "terms", "counts"])
                yield own.filter(pa.array(n > 0))

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(read, f"id {id_type}, n long, terms array<int>, counts array<int>")


def _holders(n_terms: int):
    """(term, df) for the documents of a task."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(n_terms, np.int64)
        for batch in batches:
            found += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_terms)
        terms = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(found[terms])], ["term", "df"])

    return read


def _similar(values: np.ndarray) -> np.ndarray:
    """A group of similar documents for each row: that of the nearest among a few of the rows."""
    draws = np.random.default_rng(1)
    points = values.astype(np.float32) @ draws.standard_normal((values.shape[1], 16), np.float32)
    points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-9)
    centres = points[draws.permutation(len(points))[: -(-len(points) // BLOCK_DOCS)]]
    return (points @ centres.T).argmax(axis=1)


def _search(items: list[tuple[np.ndarray, np.ndarray]], floors: np.ndarray, weights: np.ndarray, n_docs: int, n_terms: int, count: int):
    """(item, id, score) of each task's best documents, for items given as (terms, factors)."""
    lists: dict[int, list[int]] = {}

    def chunk(ids: pa.Array, n: np.ndarray, terms: pa.Array, counts: pa.Array, least: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        row = np.repeat(np.arange(len(n)), terms.value_lengths().to_numpy())
        term, tf = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
        m = 100 - 25 + 25 * n * n_docs // n_terms
        values = np.zeros((len(n), len(weights)), np.int32)
        values[row, term] = 1_000_000_000 * tf // (1000 * tf + 12 * m[row])
        group, most = _similar(values * weights.astype(np.float32)), values.max(axis=0).astype(np.int64)
        order = np.lexsort((group[row], term))
        postings, ends = row[order], np.searchsorted(term[order], np.arange(len(weights) + 1))

        lists.clear()
        for item, (own, factor) in enumerate(items):
            reach = factor * most[own]
            by_reach = np.argsort(reach, kind="stable")
            for t in own[by_reach[np.cumsum(reach[by_reach]) >= max(1, least[item])]].tolist():
                lists.setdefault(t, []).append(item)
        found: dict[int, list[np.ndarray]] = {}
        for t, askers in lists.items():
            held = postings[ends[t] : ends[t + 1]]
            heads = np.flatnonzero(np.diff(group[held], prepend=-1))
            together = np.unique(np.concatenate([items[item][0] for item in askers]))
            summary = np.maximum.reduceat(values[np.ix_(held, together)], heads, axis=0)
            block = np.repeat(np.arange(len(heads)), np.diff(heads, append=len(held)))
            for item in askers:
                own, factor = items[item]
                found.setdefault(item, []).append(held[(summary[:, np.searchsorted(together, own)] @ factor >= max(1, least[item]))[block]])
        place = pc.rank(ids, "ascending", null_placement="at_end", tiebreaker="first").to_numpy()
        for item, parts in found.items():
            rows = np.unique(np.concatenate(parts))
            own, factor = items[item]
            score = values[np.ix_(rows, own)] @ factor
            rows, score = rows[score >= max(1, least[item])], score[score >= max(1, least[item])]
            best = np.lexsort((place[rows], -score))[:count]
            if len(best):
                yield item, rows[best], score[best]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least, scores = floors.copy(), {}
        for whole in batches:
            step = max(1, CHUNK_CELLS // len(weights))
            for at in range(0, whole.num_rows, step):
                ids, n, terms, counts = whole.slice(at, step).columns
                for item, rows, score in chunk(ids, n.to_numpy(), terms, counts, least):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), item, np.int32)), ids.take(pa.array(rows)), pa.array(score)], ["item", "id", "score"])
                    scores[item] = np.sort(np.concatenate([scores.get(item, score[:0]), score]))[-count:]
                    if len(scores[item]) == count:
                        least[item] = max(least[item], scores[item][0])

    return read


def rank_documents(docs: DataFrame, queries: DataFrame, count: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """(query id, rank, id, score) of the `count` best documents for each query.

    Terms are runs of letters, digits and characters beyond ASCII, A-Z lower-cased. With N
    documents that have terms, L terms in them, and n in this one, a term that `df` of them
    hold weighs w = floor(1000 ln((2N + 2) / (2 df + 1))), and adds
    w * (10**9 tf div (1000 tf + 12 m)), where m = 75 + 25 n N div L, each time it occurs in
    the query. Only scores above 0 count; equal ones rank by id, null ids last. Queries
    without terms, null ones too, have no rows, and queries that share an id are one.
    Every row of `docs` is a document of its own. Other columns are not looked at.
    """
    terms = stored(_query_terms(queries, query_id, query_text), "query-terms")
    blocks = -(-terms.count() // QUERY_TERMS)
    id_type, item_type = docs.schema[id_col].dataType.simpleString(), queries.schema[query_id].dataType.simpleString()
    ranked = docs.sparkSession.createDataFrame([], f"{query_id} {item_type}, rank int, {id_col} {id_type}, score long")
    for block in range(blocks):
        asked = terms.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).orderBy("item").toArrow()
        if asked.num_rows:
            ranked = ranked.unionByName(_ranked(docs, asked, count, id_col, text_col, query_id))
    return ranked


def _ranked(docs: DataFrame, asked: pa.Table, count: int, id_col: str, text_col: str, query_id: str) -> DataFrame:
    """The best documents for a bounded number of queries, given by their terms."""
    wanted, at = np.unique(asked["term"].to_numpy().view(np.uint64), return_inverse=True)
    names = asked["item"].combine_chunks().dictionary_encode("encode")
    item, repeats = names.indices.to_numpy(), asked["repeats"].to_numpy()
    held = stored(_counted_terms(docs, id_col, text_col, wanted), "counted-terms")
    n_docs, n_terms = held.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    df = np.zeros(len(wanted), np.int64)
    for row in held.select("terms").mapInArrow(_holders(len(wanted)), "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toLocalIterator():
        df[row["term"]] = row["df"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in df.tolist()], np.int64)
    heads = np.searchsorted(item, np.arange(len(names.dictionary) + 1))
    items = [(at[a:b], repeats[a:b] * weights[at[a:b]]) for a, b in zip(heads[:-1], heads[1:], strict=True)]

    def best(rows: DataFrame, floors: np.ndarray) -> DataFrame:
        id_type = held.schema["id"].dataType.simpleString()
        found = rows.mapInArrow(_search(items, floors, weights, n_docs, n_terms, count), f"item int, id {id_type}, score long")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    floors = np.zeros(len(items), np.int64)
    first = best(held.where(F.pmod(F.xxhash64("id", "n"), F.lit(FIRST_SHARE)) == 0), floors)
    for row in first.where(F.col("rank") == count).select("item", "score").toLocalIterator():
        floors[row["item"]] = row["score"]
    named = docs.sparkSession.createDataFrame(pa.table({"item": pa.array(np.arange(len(items), dtype=np.int32)), query_id: names.dictionary}))
    return best(held, floors).join(named, "item").select(query_id, "rank", F.col("id").alias(id_col), "score")
