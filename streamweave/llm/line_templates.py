"""Drop lines that are repeated across documents, by a tree of line templates.

Lines are parsed to a fixed depth: by their number of words, then by several selections of
their words; words with digits are variable fields. Lines that agree in a selection are
compared word by word with the most frequent one among them. Those like it form a
template, so other fields may vary anywhere in a line. A template found in many documents
is boilerplate. Its lines are dropped everywhere but in the document with the least id, so
no text vanishes from the collection.

All steps are DataFrame functions; only lines with a frequent selection are compared.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamweave.llm.bitmaps import split_by_keys
from streamweave.llm.storage import WorkTables

LEADING_WORDS = 3
# Lines of fewer words must be equal but for fields with digits.
LEAST_WORDS_TO_VARY = 5
# From so many words on, a third of them may vary; in shorter lines, a fifth of those without digits.
LONG_LINE = 12
# Up to here, leaving out two of five residues of the positions meets any two varying words.
_SHORT = 15
_SAMPLES = 8
_FIELD = "<*>"


def _words(line: Column) -> Column:
    return F.filter(F.split(F.regexp_replace(line, r"[^\s]*[0-9][^\s]*", _FIELD), r"\s+"), lambda w: w != "")


def _selections(line: Column) -> Column:
    """Hashes of a line's words, all of them first, then of selections; none for a blank line."""

    def of(words: Column) -> Column:
        size = F.size(words)
        third = F.ceil((size - LEADING_WORDS) / 3).cast("int")
        whole = F.xxhash64(size, F.lit(-1), words)
        thirds = [F.xxhash64(size, F.lit(i), F.slice(words, 1, LEADING_WORDS + i * third),
                             F.slice(words, LEADING_WORDS + 1 + (i + 1) * third, size)) for i in range(3)]
        short = [F.xxhash64(size, F.lit(10 + k), *(F.get(words, F.lit(i)) for i in range(_SHORT) if i % 5 not in left_out))
                 for k, left_out in enumerate(combinations(range(5), 2))]
        # Five words each, one from every fifth of the line.
        sampled = [F.xxhash64(size, F.lit(30 + k), *(
            F.get(words, (size * F.lit((i + (5 * k + i + 1) * 0.6180339887 % 1) / 5)).cast("int")) for i in range(5)))
            for k in range(_SAMPLES)]
        return F.when(size == 0, F.array().cast("array<bigint>")).when(size < LEAST_WORDS_TO_VARY, F.array(whole)).when(
            size < LONG_LINE, F.array(whole, *short)).when(
            size < _SHORT, F.array(whole, *thirds, *short)).otherwise(F.array(whole, *thirds, *sampled))

    # A one-element array binds the words to a name, so that they are computed once.
    return F.transform(F.array(_words(line)), of)[0]


def _alike(words: Column, others: Column) -> Column:
    """Whether two lines of equally many words differ in few enough of them."""
    differ = F.size(F.filter(F.zip_with(words, others, lambda a, b: a != b), lambda d: d))
    fixed = F.size(F.filter(others, lambda w: w != _FIELD))
    return F.when(F.size(words) >= LONG_LINE, differ * 3 <= F.size(words)).otherwise(differ * 5 <= fixed)


def _template_lines(docs: DataFrame, parsed: DataFrame, text_col: str, mark: Column, min_docs: int, tables: WorkTables) -> DataFrame:
    """(row, id, mark, line, selection): the lines like the most frequent one with the same selection."""
    spread = parsed.select(F.explode(F.array_distinct(F.flatten("selections"))).alias("selection"))
    frequent = tables.store(spread.groupBy("selection").count().where(F.col("count") >= min_docs).select("selection"), "frequent-selections")
    at = parsed.select("row", "id", "mark", F.posexplode("selections").alias("line", "own")).select(
        "row", "id", "mark", "line", F.col("own")[0].alias("whole"), F.explode("own").alias("selection"))
    at = tables.store(at.join(frequent, "selection"), "frequent-lines")

    variants = at.groupBy("selection", "whole").agg(F.count("*").alias("n"), F.min(F.struct("mark", "line")).alias("place"))
    leaders = variants.groupBy("selection").agg(F.max(F.struct("n", "whole")).alias("most"), F.count("*").alias("variants"))
    variants = tables.store(variants.join(leaders.where("variants > 1"), "selection").select(
        "selection", "whole", F.col("most.whole").alias("leader"), "place"), "line-variants")
    # One place of each distinct line, to read its words from.
    places = variants.groupBy("whole").agg(F.min("place").alias("place")).groupBy("place.mark").agg(
        F.collect_list(F.struct("whole", "place.line")).alias("lines"))
    places = places.checkpoint()
    texts = docs.where(F.col(text_col).isNotNull()).select(mark.alias("mark"), F.col(text_col).alias("text"))
    texts, _ = split_by_keys(texts, F.col("mark"), places, "mark")
    words = texts.join(places, "mark").select(F.split("text", "\n").alias("text"), F.explode("lines").alias("at")).select(
        F.col("at.whole").alias("whole"), _words(F.get("text", F.col("at.line"))).alias("words")).dropDuplicates(["whole"])
    words = tables.store(words, "variant-words")
    unlike = variants.where("whole <> leader").join(words, "whole").join(
        words.select(F.col("whole").alias("leader"), F.col("words").alias("others")), "leader").where(
        ~_alike(F.col("words"), F.col("others"))).select("selection", "whole")
    return at.join(tables.store(unlike, "unlike-lines"), ["selection", "whole"], "left_anti")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_docs: int = 10) -> DataFrame:
    """`docs` without the lines whose template stands in at least `min_docs` documents.

    The document with the template's least id keeps them. Adds n_lines and n_dropped,
    replacing columns of these names; other columns stay. Lines end at line feeds; the
    kept ones are joined again as they were. Null texts stay null, and texts all of whose
    lines go become empty. Rows without an id, and rows that share an id, are treated as
    any other; such rows lose the same lines if their texts are equal.
    """
    tables = WorkTables(docs.sparkSession)
    docs = docs.drop(*(c for c in docs.columns if c.lower() in ("n_lines", "n_dropped")))
    mark = F.xxhash64(id_col, text_col)
    parsed = tables.store(docs.where(F.col(text_col).isNotNull()).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), mark.alias("mark"),
        F.transform(F.split(text_col, "\n"), _selections).alias("selections")), "line-selections")

    alike = _template_lines(docs, parsed, text_col, mark, min_docs, tables)
    repeated = alike.groupBy("selection").agg(
        F.countDistinct("row").alias("n"), F.min(F.struct(F.col("id").isNull(), "id", "mark")).alias("first")
    ).where(F.col("n") >= min_docs).select("selection", F.col("first.mark").alias("keeper"))
    repeated = tables.store(repeated, "repeated-templates")
    found = alike.join(repeated, "selection").where("mark <> keeper").groupBy("mark").agg(
        F.collect_set("line").alias("gone")).checkpoint()
    tables.clear()

    # Qualified names keep the columns of `docs` apart from the operator's own.
    docs = docs.alias("docs")
    text = F.col(f"docs.`{text_col}`")
    lines = F.split(text, "\n")
    own_mark = F.xxhash64(F.col(f"docs.`{id_col}`"), text)

    def without(rows: DataFrame, gone: Column) -> DataFrame:
        own = {c: F.col(f"docs.`{c}`") for c in docs.columns}
        kept = F.filter(lines, lambda _, i: ~F.array_contains(gone, i))
        own[text_col] = F.when(F.size(gone) == 0, text).otherwise(F.array_join(kept, "\n"))
        return rows.select(
            *(column.alias(name) for name, column in own.items()),
            F.when(text.isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
            F.size(gone).cast("long").alias("n_dropped"))

    # Only texts that may lose lines are shuffled.
    touched, whole = split_by_keys(docs, own_mark, found, "mark")
    none = F.array().cast("array<int>")
    touched = touched.join(found.alias("found"), own_mark == F.col("found.mark"), "left")
    return without(touched, F.coalesce("found.gone", none)).unionByName(without(whole, none))
