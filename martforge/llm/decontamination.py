"""Benchmark decontamination with a positional inverted index.

Training texts are indexed in blocks of about a million words: the terms of the block, and for each
term the sorted list of its word positions. Test texts are cut into windows of consecutive words. In
each block, the search starts from the positions of a window's rarest word, shifts them back to where
the window would begin, and intersects them with the shifted list of the next rarest word, until every
word is matched. Lists are compared exactly for phrases and within a few words for near matches.
A block is searched as soon as it is full and then let go, so a task holds one block at a time,
however many documents it reads, and no index is written.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.llm.frames import stored, with_row_key

WINDOW = 10
NEAR_WORDS = 2
BLOCK_WORDS = 1_000_000
TEST_CHARS_AT_ONCE = 20_000_000
CANDIDATES_AT_ONCE = 2_000_000
GAP = 64  # unused positions between documents, so that no match crosses them

# Every byte that is no ASCII letter, digit or part of a longer character separates words.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters, digits and all characters beyond ASCII."""
    return (text or "").encode().translate(WORD_BYTES).split()


class Numbering(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


def doc_starts(n_words: np.ndarray) -> np.ndarray:
    """Position of each document's first word in its block."""
    return np.cumsum(n_words + GAP) - n_words


class Block(NamedTuple):
    """The positional index of some documents: per term, the positions of its words in ascending order."""

    n_words: np.ndarray
    terms: pa.Array
    list_ends: np.ndarray
    positions: np.ndarray


def index_block(codes: list[np.ndarray], terms: Numbering) -> Block:
    """The index of documents whose words are given as numbers of ``terms``."""
    n_words = np.array([len(c) for c in codes], dtype=np.int64)
    words = np.concatenate(codes)
    positions = np.arange(len(words)) + np.repeat(doc_starts(n_words) - (np.cumsum(n_words) - n_words), n_words)
    return Block(n_words, pa.array(list(terms), pa.binary()).cast(pa.string()),
                 np.cumsum(np.bincount(words, minlength=len(terms))), positions[np.argsort(words, kind="stable")])


def index_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, Block]]:
    """The batches' documents without their last column, the text, in blocks with their index."""
    docs, codes, terms, size = [], [], Numbering(), 0
    for batch in batches:
        begin = 0
        for at, text in enumerate(batch.column(batch.num_columns - 1), 1):
            words = words_of(text.as_py())
            codes.append(np.fromiter(map(terms.__getitem__, words), np.int64, len(words)))
            size += len(words) + GAP
            if size >= BLOCK_WORDS or at == batch.num_rows:
                docs.append(batch.select(batch.schema.names[:-1]).slice(begin, at - begin))
                begin = at
            if size >= BLOCK_WORDS:
                yield pa.Table.from_batches(docs), index_block(codes, terms)
                docs, codes, terms, size = [], [], Numbering(), 0
    if codes:
        yield pa.Table.from_batches(docs), index_block(codes, terms)


class Phrases:
    """Windows of test texts, ready to be searched in index blocks."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        numbers = Numbering()
        self.ids, rows, owners = [], [], []
        for item_id, text in items:
            words = [numbers[w] for w in words_of(text)]
            width = min(window, len(words))
            for at in range(len(words) - width + 1 if words else 0):
                rows.append(words[at:at + width] + [-1] * (window - width))
                owners.append(len(self.ids))
            self.ids.append(item_id)
        self.terms = pa.array(list(numbers), pa.binary()).cast(pa.string())
        self.words = np.array(rows, dtype=np.int64).reshape(-1, window)
        self.owners = np.array(owners, dtype=np.int64)

    def search(self, terms: pa.Array, ends: np.ndarray, positions: np.ndarray, near: int) -> tuple[np.ndarray, ...]:
        """Matches in one block: window number, start position, and whether it is exact."""
        found = pc.index_in(self.terms, value_set=terms).to_numpy(zero_copy_only=False)
        known = np.flatnonzero(~np.isnan(found)) if found.dtype.kind == "f" else np.arange(len(found))
        place = found[known].astype(np.int64)
        first = np.where(place > 0, ends[place - 1], 0)
        counts = np.zeros(len(found), np.int64)
        counts[known] = ends[place] - first
        # All lists of test terms in one sorted array: term number, then position.
        stride = int(positions.max(initial=0)) + 4 * GAP
        picked = np.repeat(first - (np.cumsum(counts[known]) - counts[known]), counts[known]) + np.arange(counts.sum())
        lists = np.repeat(known, counts[known]) * stride + positions[picked] + GAP
        list_starts = np.cumsum(counts) - counts

        sizes = np.where(self.words >= 0, counts[self.words], np.iinfo(np.int64).max)
        rarest_first = np.argsort(sizes, axis=1, kind="stable")
        alive = np.flatnonzero(sizes.min(axis=1, initial=1) > 0) if len(sizes) else np.array([], np.int64)
        anchors = rarest_first[:, 0] if len(sizes) else alive
        frequency = sizes[alive, anchors[alive]]
        groups = np.split(alive, np.flatnonzero(np.diff(np.cumsum(frequency) // CANDIDATES_AT_ONCE)) + 1)
        results = [self._intersect(g, rarest_first, sizes, lists, list_starts, stride, near) for g in groups]
        return tuple(np.concatenate(parts) for parts in zip(*results))

    def _intersect(self, windows, rarest_first, sizes, lists, list_starts, stride, near):
        anchor = rarest_first[windows, 0]
        n = sizes[windows, anchor]
        window = np.repeat(windows, n)
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        start = lists[list_starts[self.words[window, np.repeat(anchor, n)]] + nth] % stride - np.repeat(anchor, n)
        exact = np.ones(len(window), bool)
        for rank in range(1, self.words.shape[1]):
            offset = rarest_first[window, rank]
            term = self.words[window, offset]
            wanted = term * stride + start + offset
            nearest = lists[np.minimum(np.searchsorted(lists, wanted - near), len(lists) - 1)]
            same = lists[np.minimum(np.searchsorted(lists, wanted), len(lists) - 1)] == wanted
            keep = (term < 0) | same | ((nearest >= wanted - near) & (nearest <= wanted + near))
            exact &= same | (term < 0)
            window, start, exact = window[keep], start[keep], exact[keep]
        return window, start - GAP, exact


MATCHES = T.ArrayType(T.StructType([
    T.StructField("item_id", T.StringType()), T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()), T.StructField("exact", T.BooleanType())]))
ARROW_MATCHES = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                    ("exact", pa.bool_())]))


def search_block(phrases: Phrases, block: Block, near: int) -> list[list[dict]]:
    """Per document of a block, the word ranges that test windows cover, joined where they touch."""
    n_words = block.n_words
    starts = doc_starts(n_words)
    matches = [[] for _ in n_words]
    if not len(phrases.words) or not n_words.sum():
        return matches
    window, at, exact = phrases.search(block.terms, block.list_ends, block.positions, near)
    item, width = phrases.owners[window], (phrases.words[window] >= 0).sum(axis=1)
    doc = np.searchsorted(starts, at + GAP // 2, side="right") - 1
    begin = np.clip(at - starts[doc], 0, None)
    end = np.minimum(at - starts[doc] + width, n_words[doc])
    order = np.lexsort((begin, exact, item, doc))
    doc, item, exact, begin, end = (x[order] for x in (doc, item, exact, begin, end))
    new = np.ones(len(doc), bool)
    new[1:] = ((np.diff(doc) != 0) | (np.diff(item) != 0) | (exact[1:] != exact[:-1]) | (begin[1:] > end[:-1]))
    firsts = np.flatnonzero(new)
    lasts = np.append(firsts[1:], len(doc)) - 1
    for f, last in zip(firsts[:len(doc)], lasts):
        matches[doc[f]].append({"item_id": phrases.ids[item[f]], "start": int(begin[f]),
                                "end": int(end[last]), "exact": bool(exact[f])})
    return matches


def find_test_passages(docs: DataFrame, tests: DataFrame, id_column: str = "doc_id",
                       window: int = WINDOW, near: int = NEAR_WORDS) -> DataFrame:
    """One row per document: its id, ``n_words``, and ``matches`` with passages of ``tests``.

    ``tests`` has ``item_id`` and ``text``. A match is a range of the document's words
    (end exclusive) covered by windows of ``window`` consecutive words of one item; an item with
    fewer words is one window. ``exact`` is false where every word of a window lies within ``near``
    words of its place. Each document is searched for every item: tests go to the tasks in groups of
    about ``TEST_CHARS_AT_ONCE`` characters, one search of all documents per group. NULL and empty texts
    have no words and match nothing; rows that repeat an id are separate documents.
    """
    tests = tests.select(F.col("item_id").cast("string").alias("item_id"), "text")
    total = tests.agg(F.sum(F.length("text"))).first()[0] or 0
    n_groups = total // TEST_CHARS_AT_ONCE + 1
    group = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_groups))
    docs = docs.select(F.monotonically_increasing_id().alias("doc_no"), F.col(id_column).alias("doc_id"), "text")
    if n_groups > 1:
        docs = stored(docs, "numbered-texts")  # the same numbers in every search
    out = T.StructType([*docs.schema.fields[:2], T.StructField("n_words", T.LongType()),
                        T.StructField("matches", MATCHES)])
    searched = []
    for number in range(n_groups):
        items = [tuple(row) for row in tests.where(group == number).collect()]
        phrases = docs.sparkSession.sparkContext.broadcast(Phrases(items, window))

        def search(batches: Iterator[pa.RecordBatch], phrases=phrases) -> Iterator[pa.RecordBatch]:
            for found, block in index_documents(batches):
                matches = pa.array(search_block(phrases.value, block, near), ARROW_MATCHES)
                found = found.append_column("n_words", pa.array(block.n_words)).append_column("matches", matches)
                yield from found.to_batches()

        searched.append(docs.mapInArrow(search, out))
    every = searched[0]
    for more in searched[1:]:
        every = every.unionByName(more)
    if n_groups > 1:
        every = every.groupBy("doc_no").agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
            F.flatten(F.collect_list("matches")).alias("matches"))
    return every.select(F.col("doc_id").alias(id_column), "n_words", "matches")


def drop_test_passages(docs: DataFrame, tests: DataFrame) -> DataFrame:
    """The documents without an exact passage of ``tests``, with all their columns."""
    keyed, key = with_row_key(docs)
    found = find_test_passages(keyed, tests, key).where(F.exists("matches", lambda m: m["exact"]))
    return keyed.join(found.select(key).distinct(), key, "left_anti").select(*docs.columns)
