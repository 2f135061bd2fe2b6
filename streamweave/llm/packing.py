"""Pack tokenized documents into sequences of fixed length with little padding.

Documents are cut into pieces of at most a sequence's length. Pieces are dealt at random
into groups of bounded size, and each group is packed first-fit decreasing: the longest
piece first, each into the first sequence with room. A tournament tree over the sequences'
free room finds that one in logarithmic time.
"""

from __future__ import annotations

import sys
import zlib
from array import array
from collections.abc import Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from streamweave.llm.batches import whole_groups
from streamweave.llm.storage import stored

GROUP_PIECES = 8192
_KEPT_WORDS = 300_000
_SLICE_BYTES = 1 << 21


# Byte-level vocabularies write bytes that don't print as letters from U+0100 on, in order.
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTED)}


class WordTokens:
    """Token ids of texts, by a tokenizer that never joins words across white space.

    Words repeat, so each distinct one is tokenized once and remembered; the memory is
    emptied when it is full. Words of Latin letters alone go straight to the vocabulary
    if the tokenizer does no more to them than to lower their case.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        samples = ["Example", "Élève", "straße", "ÅNGSTRÖM"]
        self.direct = all(self._letters(w.lower()) == self.tokenizer.encode(w, add_special_tokens=False).ids for w in samples)

    def _letters(self, word: str) -> list[int]:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return [t.id for t in self.tokenizer.model.tokenize(word)]

    def _add(self, words: list[str]) -> None:
        rest = []
        for word in words:
            if self.direct and word.isalpha() and (word.isascii() or max(word) < "\u0250") and word.islower():
                self.known[word] = array("I", self._letters(word)).tobytes()
            else:
                rest.append(word)
        for word, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False), strict=True):
            self.known[word] = array("I", found.ids).tobytes()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, end of each text in them)."""
        words = pc.ascii_split_whitespace(texts)
        counts = words.value_lengths().to_numpy()
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        if len(self.known) > _KEPT_WORDS:
            self.known.clear()
        known = self.known
        new = [w for w in distinct if w not in known]
        stems = []
        # Case and a full stop or comma after letters don't change how the rest is split.
        for word in new:
            stem = word[:-1] if word[-1:] in (".", ",") else word
            if not stem.isalpha():
                stem = word
            elif stem.isascii() or max(stem) < "\u0130":
                stem = stem.lower()
            stems.append(stem)
        self._add([w for w in dict.fromkeys([*stems, ".", ","]) if w not in known])
        for word, stem in zip(new, stems, strict=True):
            known[word] = known[stem] if len(word) == len(stem) else known[stem] + known[word[-1]]
        parts = [known[w] for w in distinct]
        flat = np.frombuffer(b"".join(parts), np.uint32)
        sizes = np.array([len(p) for p in parts], np.int64) // 4
        heads = np.cumsum(sizes) - sizes
        at = coded.indices.to_numpy()
        lengths = sizes[at]
        ends = np.cumsum(lengths)
        ids = flat[np.arange(lengths.sum()) - np.repeat(ends - lengths - heads[at], lengths)]
        return ids, np.concatenate([[0], ends])[np.cumsum(counts)]


def word_tokens(path: str) -> WordTokens:
    """The tokenizer of this Python process, kept from task to task.

    Loading it anew for every task leaves memory behind that the process never gives back.
    Functions and classes are shipped anew with every task, so it is kept in a module that
    the process makes for it.
    """
    kept = vars(sys.modules.setdefault("kept_word_tokens", ModuleType("kept_word_tokens")))
    if kept.get("path") != path:
        kept.update(path=path, tokens=WordTokens(path))
    return kept["tokens"]


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str, text_col: str, length: int, end_id: int) -> DataFrame:
    """(id, start, length, ids_crc32, doc_tokens) of every piece; a document's ids end with `end_id`."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer_path)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            until = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64))
            start = 0
            while start < len(texts):
                limit = (until[start - 1] if start else 0) + _SLICE_BYTES
                stop = max(start + 1, int(np.searchsorted(until, limit, "right")))
                ids, ends = tokens(texts.slice(start, stop - start))
                rows, begun = [], 0
                for row, end in enumerate(ends.tolist()):
                    own = np.append(ids[begun:end], np.uint32(end_id)).astype("<u4")
                    rows += [(start + row, at, min(length, len(own) - at), zlib.crc32(own[at : at + length].tobytes()), len(own))
                             for at in range(0, len(own), length)]
                    begun = end
                row, *columns = np.array(rows, np.int64).T
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), *map(pa.array, columns)],
                                                 ["id", "start", "length", "ids_crc32", "doc_tokens"])
                start = stop

    return docs.select(id_col, text_col).mapInArrow(
        read, f"id {id_type}, start long, length long, ids_crc32 long, doc_tokens long")


def first_fit(sizes: list[int], room: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each size, placed in the given order into the first bin with room."""
    leaves = 1 << max(0, (len(sizes) - 1).bit_length())
    free = [room] * (2 * leaves)  # free[i] is the most room among the bins below node i
    places = []
    for size in sizes:
        node = 1
        while node < leaves:
            node *= 2
            if free[node] < size:
                node += 1
        places.append((node - leaves, room - free[node]))
        free[node] -= size
        while node > 1:
            node //= 2
            most = max(free[2 * node], free[2 * node + 1])
            if free[node] == most:
                break
            free[node] = most
    placed = np.array(places, np.int64).reshape(-1, 2)
    return placed[:, 0], placed[:, 1]


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   length: int = 4096, end_id: int = 2, seed: int = 1) -> DataFrame:
    """One row per piece: where it lies in its document and in which sequence at which offset.

    Every document has at least one piece, as `end_id` follows its ids; null texts count as
    empty. Equal rows are packed as often as they occur. No two pieces overlap, and each
    sequence is filled from offset 0 without gaps. ids_crc32 is the checksum of a piece's
    ids as little-endian 32-bit numbers. An empty table gives no rows.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, id_col, text_col, length, end_id), "pieces")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "group", 4096):
            group, size = table["group"].to_numpy(), table["length"].to_numpy()
            sequence, offset = np.empty(len(size), np.int64), np.empty(len(size), np.int64)
            heads = np.flatnonzero(np.diff(group, prepend=-1))
            for a, b in zip(heads, [*heads[1:], len(group)], strict=True):
                bins, offset[a:b] = first_fit(size[a:b].tolist(), length)
                sequence[a:b] = (group[a] << 32) + bins
            table = table.drop_columns(["group"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
            yield from table.to_batches()

    group = F.pmod(F.xxhash64("id", "start", F.lit(seed)), F.lit(groups)).alias("group")
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    dealt = pieces.select("*", group).repartition("group").sortWithinPartitions("group", F.desc("length"), "id", "start")
    return dealt.mapInArrow(pack, schema).withColumnRenamed("id", id_col)
