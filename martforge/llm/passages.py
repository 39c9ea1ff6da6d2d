"""Passages that repeat across documents, found by collinear chaining of shared seeds.

Each text is sampled to runs of five words whose hash is small, or the smallest in its neighbourhood,
so texts that share a passage share seeds even if every eighth word differs. Every seed is matched
with its first document in the corpus, not with all others: a passage found in many documents costs
one match per document. That document may have the seed in other company, so longer runs are sampled
and matched too: the first document with one of those has a whole passage. The matches of two documents are chained in order with a Fenwick tree, losing score for
every word skipped, and the chains are aligned word by word to find where the passage begins and
ends and how much of it differs.
"""

from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.llm.frames import small_groups, stored
from martforge.llm.ngram_join import REMEMBERED_WORDS, WordHashes, probably_among

SEED_WORDS = 5
NEIGHBOURHOOD = 12
SMALL_HASH = np.uint64(2**64 // 4)
MIN_PASSAGE = 40
MIN_SAME_PCT = 75
GAP_COST = 0.05  # per word skipped in either text
MARGIN = 64  # words looked at beyond a chain's outer seeds
LONGEST_GAP = 64
COUNTED_PART = 64  # common seeds are looked for in one of so many documents
COMMON_PARTS = 1000  # a seed is common when more than this fraction of those have it
LEAST_COMMON = 50

SEEDS = T.StructType([T.StructField("h", T.ArrayType(T.LongType())), T.StructField("at", T.ArrayType(T.IntegerType()))])
CHAINS = T.ArrayType(T.StructType([T.StructField("xs", T.ArrayType(T.IntegerType())),
                                   T.StructField("ys", T.ArrayType(T.IntegerType()))]))
ALIGNED = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in
                                    ("start", "end", "first_start", "first_end", "same_words")]))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def smallest_nearby(hashes: np.ndarray) -> np.ndarray:
    """Places of the smallest hash in each neighbourhood."""
    windows = sliding_window_view(hashes, min(NEIGHBOURHOOD, len(hashes)))
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def seeds_of(text: str | None, hashes: WordHashes) -> tuple[list[int], list[int]]:
    """Hashes and positions of sampled runs of ``SEED_WORDS`` and of ``MIN_PASSAGE`` words of a text.

    Every place of a run counts, but for stretches that repeat a few words for long: where a run comes
    back within ``MIN_PASSAGE`` words again and again, its first place and, under another hash, its last
    one bound the stretch.
    """
    words = words_of(text)
    if len(words) < SEED_WORDS:
        return [], []
    if len(hashes) > REMEMBERED_WORDS:
        hashes.clear()
    word = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    mixed = np.zeros(len(words) - SEED_WORDS + 1, np.uint64)
    for at in range(SEED_WORDS):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + word[at:at + len(mixed)]
        mixed ^= mixed >> np.uint64(29)
    picked = np.union1d(smallest_nearby(mixed), np.flatnonzero(mixed < SMALL_HASH))
    values = mixed[picked].view(np.int64)
    if len(words) >= MIN_PASSAGE:
        longer = np.zeros(len(words) - MIN_PASSAGE + 1, np.uint64)
        for at in range(0, MIN_PASSAGE, SEED_WORDS):
            longer = longer * np.uint64(0x9E3779B97F4A7C15) + mixed[at:at + len(longer)]
            longer ^= longer >> np.uint64(29)
        also = smallest_nearby(longer)
        picked, values = np.concatenate([picked, also]), np.concatenate([values, longer[also].view(np.int64)])
    order = np.lexsort((picked, values))
    picked, values = picked[order], values[order]
    begins = np.ones(len(values) + 1, bool)
    begins[1:-1] = (np.diff(values) != 0) | (np.diff(picked) >= MIN_PASSAGE)
    first, last = begins[:-1], begins[1:] & ~begins[:-1]
    return np.concatenate([values[first], ~values[last]]).tolist(), np.concatenate([picked[first], picked[last]]).tolist()


@F.pandas_udf(SEEDS)
def seeds(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    hashes = WordHashes()
    for texts in small_groups(batches):
        yield pd.DataFrame([seeds_of(text, hashes) for text in texts], columns=SEEDS.names)


class PrefixMaximum:
    """A Fenwick tree over places 0 to n - 1: the best value, and its owner, at or before a place."""

    def __init__(self, n: int):
        self.best = [(float("-inf"), -1)] * (n + 1)

    def raise_to(self, place: int, value: tuple[float, int]) -> None:
        place += 1
        while place < len(self.best):
            self.best[place] = max(self.best[place], value)
            place += place & -place

    def up_to(self, place: int) -> tuple[float, int]:
        found, place = self.best[0], place + 1
        while place > 0:
            found = max(found, self.best[place])
            place -= place & -place
        return found


def chains_of(matches: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Ordered matches that increase in both texts and are worth their gaps, the best chains first."""
    matches = sorted(set(matches), key=lambda m: (m[0], -m[1]))
    place = {y: i for i, y in enumerate(sorted({y for _, y in matches}))}
    tree, score, before = PrefixMaximum(len(place)), [], []
    for i, (x, y) in enumerate(matches):
        best, owner = tree.up_to(place[y] - 1)
        gain = best - GAP_COST * (x + y)
        score.append(SEED_WORDS + max(gain, 0.0))
        before.append(owner if gain > 0 else -1)
        tree.raise_to(place[y], (score[i] + GAP_COST * (x + y), i))
    used, chains = set(), []
    for i in sorted(range(len(matches)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(matches[i])
            i = before[i]
        if chain:
            chains.append(chain[::-1])
    return chains


@F.pandas_udf(CHAINS)
def chained(matches: pd.Series) -> pd.Series:
    return pd.Series([[{"xs": [x for x, _ in chain], "ys": [y for _, y in chain]}
                       for chain in chains_of([(m["x"], m["y"]) for m in found])] for found in matches], dtype=object)


@F.pandas_udf(T.BinaryType())
def cut(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.Series:
    """The words of each text from ``first`` to before ``last``, joined by spaces."""
    return pd.Series([b" ".join(words_of(text)[first:last]) for text, first, last in zip(texts, firsts, lasts)],
                     dtype=object)


def same_enough(piece: tuple[int, int, int, int, int]) -> bool:
    start, end, first_start, first_end, same = piece
    return 100 * same >= MIN_SAME_PCT * max(end - start, first_end - first_start)


def reach(a: list[bytes], b: list[bytes]) -> tuple[int, int, int]:
    """How far a passage goes on into what follows in both texts, and how many words are equal there."""
    best, top, same = (0, 0, 0), 0, 0
    for block in SequenceMatcher(None, a, b, autojunk=False).get_matching_blocks():
        same += block.size
        end = block.a + block.size, block.b + block.size
        score = 100 * same - MIN_SAME_PCT * max(end)
        if block.size and score > top:
            best, top = (*end, same), score
    return best


def extended(a: list[bytes], b: list[bytes], piece: tuple[int, int, int, int, int]) -> tuple[int, int, int, int, int]:
    """The piece with what belongs to it up to ``MARGIN`` words before and behind."""
    start, end, first_start, first_end, same = piece
    before = a[max(start - MARGIN, 0):start][::-1], b[max(first_start - MARGIN, 0):first_start][::-1]
    behind = a[end:end + MARGIN], b[first_end:first_end + MARGIN]
    common = sum(sum((Counter(x) & Counter(y)).values()) for x, y in (before, behind))
    if 100 * (same + common) < MIN_SAME_PCT * MIN_PASSAGE:
        return piece  # too short in any case
    (x, y, more), (to_x, to_y, yet_more) = reach(*before), reach(*behind)
    return start - x, end + to_x, first_start - y, first_end + to_y, same + more + yet_more


def align(a: list[bytes], b: list[bytes], anchors: list[tuple[int, int]]) -> list[tuple[int, int, int, int, int]]:
    """The passages along a chain: start and end in both word lists, and the number of equal words.

    Neighbouring runs of equal words belong to one passage if enough words are equal in both and
    what lies between, and no more than ``LONGEST_GAP`` words lie there.
    """
    pieces, gaps, end = [], [], (0, 0)
    for x, y in anchors:
        if x < end[0] or y < end[1]:
            continue  # inside the run that an earlier seed began
        start = x, y
        while start[0] > end[0] and start[1] > end[1] and a[start[0] - 1] == b[start[1] - 1]:
            start = start[0] - 1, start[1] - 1
        while x < len(a) and y < len(b) and a[x] == b[y]:
            x, y = x + 1, y + 1
        if not pieces or max(start[0] - end[0], start[1] - end[1]) > LONGEST_GAP:
            gaps.append(None)
        else:
            between = SequenceMatcher(None, a[end[0]:start[0]], b[end[1]:start[1]], autojunk=False)
            gaps.append(sum(block.size for block in between.get_matching_blocks()))
        end = x, y
        pieces.append((start[0], x, start[1], y, x - start[0]))
        while gaps[-1] is not None:
            before, last = pieces[-2:]
            joined = before[0], last[1], before[2], last[3], before[4] + gaps[-1] + last[4]
            if not same_enough(joined):
                break
            pieces[-2:] = [joined]
            gaps.pop()
    return list(dict.fromkeys(extended(a, b, piece) for piece in pieces))


@F.pandas_udf(ALIGNED)
def aligned(own: pd.Series, other: pd.Series, xs: pd.Series, ys: pd.Series) -> pd.Series:
    """Alignments in word positions of the whole texts; the pieces begin ``MARGIN`` before the chain."""
    rows = []
    for a, b, x, y in zip(own, other, xs, ys):
        from_x, from_y = max(x[0] - MARGIN, 0), max(y[0] - MARGIN, 0)
        found = align(a.split(), b.split(), list(zip((x - from_x).tolist(), (y - from_y).tolist())))
        rows.append([{"start": p[0] + from_x, "end": p[1] + from_x, "first_start": p[2] + from_y,
                      "first_end": p[3] + from_y, "same_words": p[4]} for p in found
                     if min(p[1] - p[0], p[3] - p[2]) >= MIN_PASSAGE and same_enough(p)])
    return pd.Series(rows, dtype=object)


def first_matches(sampled: DataFrame) -> DataFrame:
    """``doc``, ``first_doc`` and places ``x, y`` of every seed that an earlier document has too.

    Seeds are dealt out once, and each meets its first document there. Seeds of very common lines would
    be too many for one task, so they are counted where they lie and meet their first document by a
    broadcast. Which seeds go that way is found on a part of the documents; the matches are the same.
    """
    seed = (sampled.select("doc", F.inline(F.arrays_zip("seeds.h", "seeds.at")))
            .select("doc", "h", F.struct("doc", "at").alias("place")))
    counted = F.pmod(F.xxhash64("doc"), F.lit(COUNTED_PART)) == 0
    limit = sampled.where(counted).count() // COMMON_PARTS + LEAST_COMMON
    common = F.broadcast(stored(seed.where(counted).groupBy("h").count().where(F.col("count") > limit).select("h"),
                                "common-seeds"))
    seed = seed.drop("doc")
    rare = seed.join(common, "h", "left_anti").withColumn("first", F.min("place").over(Window.partitionBy("h")))
    often = seed.join(common, "h")
    often = often.join(F.broadcast(often.groupBy("h").agg(F.min("place").alias("first"))), "h")
    return (rare.unionByName(often).where("place.doc <> first.doc")
            .select("place.doc", F.col("first.doc").alias("first_doc"), F.col("place.at").alias("x"),
                    F.col("first.at").alias("y")))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per passage of a document that an earlier document has too.

    Columns: ``doc_id``, ``start`` and ``end`` (in words, end exclusive), ``first_doc_id``,
    ``first_start``, ``first_end``, and ``same_words``. Passages have at least ``MIN_PASSAGE`` words,
    of which ``MIN_SAME_PCT`` percent are equal. Words are runs of anything but ASCII white space,
    with A-Z in lower case. Rows that repeat a text repeat all of it, unless they repeat the id too:
    those count as one document. NULL and empty texts have no passages.
    """
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    sampled = stored(keyed.select(F.monotonically_increasing_id().alias("doc"), "doc_id", "row_key",
                                  seeds("text").alias("seeds")), "passage-seeds")
    matches = (first_matches(sampled).groupBy("doc", "first_doc")
               .agg(F.collect_list(F.struct("x", "y")).alias("matches")))
    span = lambda at: F.element_at(at, -1) + SEED_WORDS - F.get(at, F.lit(0))
    chains = (matches.select("doc", "first_doc", F.inline(chained("matches")))
              .where(F.greatest(span("xs"), span("ys")) + 2 * MARGIN >= MIN_PASSAGE))
    names = sampled.select("doc", "doc_id", "row_key")
    chains = stored(chains.join(names, "doc")
                    .join(names.select(F.col("doc").alias("first_doc"), F.col("doc_id").alias("first_doc_id"),
                                       F.col("row_key").alias("first_key")), "first_doc")
                    .where("row_key <> first_key"), "passage-chains")

    def words(at: str) -> Column:
        return cut("text", F.greatest(F.get(at, F.lit(0)) - MARGIN, F.lit(0)), F.element_at(at, -1) + SEED_WORDS + MARGIN)

    # Texts are dealt out once. The words of a chain are cut there, and go to the text that had them first.
    asked = chains.select(F.explode(F.array("row_key", "first_key")).alias("row_key"))
    texts = probably_among(keyed.select("row_key", "text"), asked).dropDuplicates(["row_key"])
    own = chains.join(texts, "row_key").withColumn("own", words("xs")).drop("text", "row_key")
    both = own.join(texts.withColumnRenamed("row_key", "first_key"), "first_key").withColumn("other", words("ys"))
    return (both.select("doc", "first_doc", "doc_id", "first_doc_id",
                        F.explode(aligned("own", "other", "xs", "ys")).alias("a")).distinct()
            .select("doc_id", "a.start", "a.end", "first_doc_id", "a.first_start", "a.first_end", "a.same_words"))
