"""Near-duplicate documents: Jaccard join on word n-grams with an R-tree over count vectors.

A document is the set of its distinct five-word shingles, and two documents link when their sets
have a Jaccard similarity of at least 0.8. The join is exact:

1. Equal sets are merged. Of two linked sets, a fixed share of their smallest shingle hashes must be
   equal, so sets that share too few of theirs with anyone are alone. So are sets with less than
   four fifths of all their shingles in common with others.
2. The rest are joined into families over shingles that linked sets must share. Shingles that few sets
   have are taken first, so that a quoted passage does not tie unrelated texts together.
3. Within a family, shingles are hashed into groups, and the counts per group make each set a point.
   The sum of coordinate minima of two points bounds their overlap from above; an R-tree applies that
   bound to whole boxes of points first. Pairs that survive are compared exactly. Only links that
   join two components are looked for, so a group of copies costs about one comparison per copy.

Families too large for one task are split. Their parts are linked through one member per component,
and only what is still apart after that is compared with all parts.
"""

from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.llm.components import connected_components
from martforge.llm.frames import free_name, small_groups, stored, with_row_key

WORDS = 5
MIN_PCT = 80
TASK_SHINGLES = 4_000_000
BIN_SHINGLES = 250_000  # small families share a task up to here: unrelated sets cost time when they meet
FREQUENT_PARTS = 2000  # a shingle is frequent when more than this fraction of all sets has it
DIMENSIONS = 256
FANOUT = 32
REMEMBERED_WORDS = 1_000_000
COUNTED_BITS = 2**48 - 1  # of a hash, where shingles are only counted: a chance match lets a set pass, at worst
FILTER_BITS = 2**27  # of the filter in front of the texts' shuffle: 16 MB are broadcast, however large the corpus is
BITMAP_BITS = 2**15  # in each row of Spark's bitmap functions
FEW_SETS = 4  # shingles that more sets have are shared by quotation more often than by copying
COMMON_BITS = 2**26  # of each of the two filters for common shingles: 8 MB, however large the corpus is


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text of fewer than
    five words has its whole sequence as one shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if len(words) < WORDS:
        whole = [xxhash.xxh3_64_intdigest(b" ".join(words))] if words else []
        return np.array(whole, dtype=np.uint64).view(np.int64)
    if len(hashes) > REMEMBERED_WORDS:
        hashes.clear()
    word = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    mixed = np.zeros(len(words) - WORDS + 1, np.uint64)
    for at in range(WORDS):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + word[at:at + len(mixed)]
        mixed ^= mixed >> np.uint64(31)
    return np.unique(mixed.view(np.int64))


def least_overlap(n):
    """Shingles that a set of ``n`` shares at least with any set it links to."""
    return (n * MIN_PCT + 99) // 100


def spare(n):
    """Extra hashes kept beyond the one that linked sets must share; they make the first test sharp."""
    return n // 20


SUMMARY = T.StructType([T.StructField("n", T.LongType()), T.StructField("set_id", T.LongType()),
                        T.StructField("smallest", T.ArrayType(T.LongType()))])


@F.pandas_udf(SUMMARY)
def summary(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Size and identity of each text's shingle set, and its smallest hashes."""
    hashes = WordHashes()
    for texts in small_groups(batches):
        rows = []
        for text in texts:
            found = shingle_set(text, hashes)
            n = len(found)
            rows.append((n, xxhash.xxh3_64_intdigest(found.tobytes()) - 2**63,
                         found[:n - least_overlap(n) + 1 + spare(n)].tolist()))
        yield pd.DataFrame(rows, columns=SUMMARY.names)


@F.pandas_udf(T.ArrayType(T.LongType()))
def shingles(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    hashes = WordHashes()
    for texts in small_groups(batches):
        yield pd.Series([shingle_set(text, hashes) for text in texts], dtype=object)


def possible_sets(sets: DataFrame) -> DataFrame:
    """``set_id``, size ``n`` and one ``row_key`` of each distinct set that could link to another one.

    If two sets link, the common ones of their shingles come early enough in both hash orders that
    the kept hashes share at least ``1 + spare`` of the smaller set. Sets that only have exact copies
    pass too; they are one set from here on.
    """
    alone = (sets.select("doc_no", F.explode("smallest").alias("h"))
             .groupBy(F.col("h").bitwiseAND(F.lit(COUNTED_BITS)))
             .agg(F.count("*").alias("n"), F.min("doc_no").alias("doc_no")).where("n = 1")
             .groupBy("doc_no").agg(F.count("*").alias("alone")))
    n = F.col("n")
    smallest_partner = F.ceil(n * MIN_PCT / 100)
    kept = F.least(n, n - smallest_partner + 1 + F.floor(n / 20))
    hits = kept - F.coalesce("alone", F.lit(0))
    return (sets.select("doc_no", "n", "set_id", "row_key").join(alone, "doc_no", "left")
            .where(hits >= 1 + F.floor(smallest_partner / 20))
            .groupBy("set_id", "n").agg(F.min("row_key").alias("row_key")))


def bitmaps(rows: DataFrame, place: Column) -> DataFrame:
    """The ``place``s of all rows as set bits, in numbered rows of ``BITMAP_BITS``."""
    return (rows.select(F.floor(place / BITMAP_BITS).alias("bitmap_no"), (place % BITMAP_BITS).alias("bit"))
            .repartition("bitmap_no").groupBy("bitmap_no").agg(F.bitmap_construct_agg("bit").alias("bits")))


def probably_among(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``row_key`` is among ``keys``, and few others.

    Every key sets one bit of a filter of fixed size, so texts that no key asks for go before they
    are shuffled. The more keys there are, the more others pass; the exact join that follows drops them.
    """
    place = F.pmod("row_key", F.lit(FILTER_BITS))
    bit = place % BITMAP_BITS
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (texts.withColumn("bitmap_no", F.floor(place / BITMAP_BITS))
            .join(F.broadcast(bitmaps(keys, place)), "bitmap_no")
            .where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*texts.columns))


def dense_sets(texts: DataFrame) -> DataFrame:
    """``set_id`` and ``shingles`` of the sets with at least ``least_overlap`` shingles that others have too.

    ``texts`` is dealt out by ``row_key``, so the counts meet the texts without another shuffle. Sets
    that pass are made a second time, which is cheaper than storing all sets and shuffling them.
    """
    alone = (texts.select("row_key", F.explode(shingles("text")).alias("h"))
             .groupBy(F.col("h").bitwiseAND(F.lit(COUNTED_BITS)))
             .agg(F.count("*").alias("n"), F.min("row_key").alias("row_key")).where("n = 1")
             .groupBy("row_key").agg(F.count("*").alias("alone")))
    needed = F.ceil(F.col("n") * MIN_PCT / 100)
    return (texts.join(alone, "row_key", "left").where(F.col("n") - F.coalesce("alone", F.lit(0)) >= needed)
            .select("set_id", shingles("text").alias("shingles")))


def common_shingles(sets: DataFrame) -> np.ndarray:
    """Two filters, one behind the other: shingles of more than ``FEW_SETS`` sets, and frequent ones.

    A few other shingles pass as well. That is no loss, since any fixed order of the shingles will do.
    """
    limit = sets.count() // FREQUENT_PARTS + 50
    counts = sets.select(F.explode("shingles").alias("h")).groupBy("h").count().where(F.col("count") > FEW_SETS)
    levels = F.when(F.col("count") > limit, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    place = F.pmod("h", F.lit(COMMON_BITS)) + F.col("level") * COMMON_BITS
    filters = np.zeros((2 * COMMON_BITS // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for row in bitmaps(counts.select("h", F.explode(levels).alias("level")), place).toLocalIterator():
        filters[row.bitmap_no] = np.frombuffer(row.bits, np.uint8)
    return filters.reshape(2, -1)


def families(sets: DataFrame) -> DataFrame:
    """``set_id`` and ``family``: linked sets are always in one family; sets alone have none."""
    common = sets.sparkSession.sparkContext.broadcast(common_shingles(sets))

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def must_share(found: pd.Series) -> pd.Series:
        def first(own: np.ndarray) -> np.ndarray:
            place = own & (COMMON_BITS - 1)
            levels = (common.value[:, place >> 3] >> (place & 7) & 1).sum(axis=0)
            return own[np.argsort(levels, kind="stable")][:len(own) - least_overlap(len(own)) + 1]
        return pd.Series([first(own) for own in found], dtype=object)

    # Linked sets differ in size by a factor of 1.25 at most, so they have a band or two in common.
    band = F.floor(F.log(F.size("shingles")) / log(1.26))
    banded = sets.select("set_id", F.explode(F.array(band, band + 1)).alias("band"), "shingles")
    keys = stored(banded.select("set_id", "band", F.explode(must_share("shingles")).alias("h")), "shingle-keys")
    lowest = keys.groupBy("h", "band").agg(F.min("set_id").alias("b"), F.count("*").alias("c")).where("c > 1")
    edges = keys.join(lowest, ["h", "band"]).select(F.col("set_id").alias("a"), "b").distinct()
    return connected_components(edges).select(F.col("node").alias("set_id"), F.col("component").alias("family"))


class CountTree:
    """An R-tree whose points are counts per hash group; a box keeps the largest count of each group."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.levels = [(points, sizes)]
        while len(self.levels[-1][0]) > FANOUT:
            boxes, least = self.levels[-1]
            at = np.arange(0, len(boxes), FANOUT)
            self.levels.append((np.maximum.reduceat(boxes, at), np.minimum.reduceat(least, at)))

    def near(self, point: np.ndarray, size: int) -> np.ndarray:
        """Points whose overlap bound with a set of ``size`` allows a link, the largest bound first."""
        nodes = np.arange(len(self.levels[-1][0]))
        for level in range(len(self.levels) - 1, -1, -1):
            boxes, least = self.levels[level]
            bound = np.minimum(boxes[nodes], point).sum(axis=1, dtype=np.int64)
            other = np.maximum(least[nodes], least_overlap(size))
            # overlap >= p (a + b - overlap), so overlap >= p / (1 + p) (a + b)
            fits = bound * (100 + MIN_PCT) >= MIN_PCT * (size + other)
            nodes, bound = nodes[fits], bound[fits]
            if level:
                below = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                nodes = below[below < len(self.levels[level - 1][0])]
        return nodes[np.argsort(-bound, kind="stable")]


def new_links(task: pd.DataFrame) -> pd.DataFrame:
    """Links that join sets of different ``label``, between sets that seek and all others of a task."""
    # Sets with the same smallest hash are likely copies: side by side they make tight boxes.
    task = task.iloc[np.argsort([s[0] for s in task["shingles"]], kind="stable")].reset_index(drop=True)
    sizes = np.array([len(s) for s in task["shingles"]])
    codes = np.unique(np.concatenate(task["shingles"].to_list()), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    own = np.repeat(np.arange(len(task)), sizes)
    points = np.bincount(own * DIMENSIONS + codes % DIMENSIONS, minlength=len(task) * DIMENSIONS)
    points = points.reshape(-1, DIMENSIONS).astype(np.int32)
    tree, labels = CountTree(points, sizes), np.unique(task["label"], return_inverse=True)[1]
    seeks, ids, in_query = task["seeks"].to_numpy(), task["set_id"].to_numpy(), np.zeros(codes.max() + 1, bool)
    links = []
    for q in np.flatnonzero(seeks):
        others = tree.near(points[q], sizes[q])
        others = others[(labels[others] != labels[q]) & (~seeks[others] | (others > q))]
        query = codes[ends[q] - sizes[q]:ends[q]]
        in_query[query] = True
        while len(others):
            c, others = others[0], others[1:]
            both = np.count_nonzero(in_query[codes[ends[c] - sizes[c]:ends[c]]])
            if 100 * both >= MIN_PCT * (sizes[q] + sizes[c] - both):
                links.append((ids[q], ids[c]))
                labels[labels == labels[c]] = labels[q]
                others = others[labels[others] != labels[q]]
        in_query[query] = False
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def links_within(rows: DataFrame, *task: Column) -> DataFrame:
    """Stored links ``a, b`` found by ``new_links`` in each task's rows."""
    chosen = rows.select(F.xxhash64(*task).alias("task"), "set_id", "label", "seeks", "shingles")
    return stored(chosen.groupBy("task").applyInPandas(new_links, "a long, b long"), "links")


def link_sets(sets: DataFrame) -> DataFrame:
    """Links ``a, b`` between distinct sets that give the same components as all links would.

    Tasks are planned on ids and sizes; the shingles join in last.
    """
    sizes = sets.select("set_id", F.size("shingles").alias("size"))
    members = stored(families(sets).join(sizes, "set_id"), "families")
    totals = members.groupBy("family").agg(F.sum("size").alias("total"))
    bins = (members.agg(F.sum("size")).first()[0] or 0) // BIN_SHINGLES + 1
    parts = F.floor(F.col("total") / TASK_SHINGLES) + 1
    placed = (members.join(totals.select("family", parts.alias("parts")), "family")
              .withColumn("part", F.pmod(F.xxhash64("set_id"), "parts")))
    rows = stored(sets.join(placed, "set_id"), "placed-sets")
    alone = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("family"), F.lit(bins)))
    links = links_within(rows.withColumn("label", F.col("set_id")).withColumn("seeks", F.lit(True)),
                         alone, F.when(F.col("parts") > 1, F.col("family")), F.col("part"))

    split = rows.where("parts > 1")
    if split.isEmpty():
        return links

    def labelled(links: DataFrame) -> DataFrame:
        found = connected_components(links).select(F.col("node").alias("set_id"), "component")
        return (split.drop("shingles").join(found, "set_id", "left")
                .withColumn("label", F.coalesce("component", "set_id")).drop("component"))

    def with_loads(chosen: DataFrame) -> DataFrame:
        loads = chosen.groupBy("family").agg((F.floor(F.sum("size") / TASK_SHINGLES) + 1).alias("loads"))
        return chosen.join(loads, "family")

    def links_among(chosen: DataFrame, *task: Column) -> DataFrame:
        return links_within(chosen.join(split.select("set_id", "shingles"), "set_id"), *task)

    # One member per component and part, spread over as many tasks as they need.
    heads = (labelled(links).groupBy("family", "part", "label")
             .agg(F.min("set_id").alias("set_id"), F.min_by("size", "set_id").alias("size"))
             .withColumn("seeks", F.lit(True)))
    links = links.union(links_among(with_loads(heads), F.col("family"), F.pmod(F.xxhash64("label"), "loads")))

    # Sets outside their family's largest component are compared with every part of the family.
    marked = stored(labelled(links), "split-families")
    main = (marked.groupBy("family", "label").count().groupBy("family")
            .agg(F.max_by("label", F.struct("count", "label")).alias("main")))
    apart = with_loads(marked.join(main, "family").where("label <> main").drop("main"))
    loads = apart.select("family", "loads").distinct()
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    seeking = (apart.withColumn("load", F.pmod(F.xxhash64("set_id"), "loads"))
               .withColumn("part", numbers("parts")).withColumn("seeks", F.lit(True)))
    waiting = marked.join(loads, "family").withColumn("load", numbers("loads")).withColumn("seeks", F.lit(False))
    return links.union(links_among(seeking.unionByName(waiting), F.col("family"), F.col("part"), F.col("load")))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that the document reaches over links, itself included.
    Documents without words link to nothing and are their own component. Rows that repeat a text are
    linked; a NULL id is never the smallest unless all ids of the component are NULL.
    """
    keyed = docs.withColumnRenamed(id_column, "doc_id").select(
        "doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    sets = stored(keyed.select("doc_id", "row_key", summary("text").alias("s"))
                  .select(F.monotonically_increasing_id().alias("doc_no"), "doc_id", "row_key", "s.*"),
                  "shingle-sets")
    # A merge join at every size: it deals texts out by row key, and the next steps build on that.
    possible = stored(possible_sets(sets), "possible-sets")
    texts = (probably_among(keyed.where("text IS NOT NULL"), possible).join(possible.hint("merge"), "row_key")
             .dropDuplicates(["row_key"]))
    dense = stored(dense_sets(texts), "dense-sets")
    groups = connected_components(link_sets(dense))
    labelled = sets.join(groups.select(F.col("node").alias("set_id"), "component"), "set_id", "left")
    group = F.coalesce("component", "set_id")
    smallest = labelled.where("n > 0").groupBy(group.alias("group")).agg(F.min("doc_id").alias("lowest"))
    return (labelled.withColumn("group", F.when(F.col("n") > 0, group)).join(smallest, "group", "left")
            .select(F.col("doc_id").alias(id_column), F.col("n").alias("n_shingles"),
                    F.coalesce("lowest", "doc_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents with one left of each group of near duplicates, with all their columns.

    The row with the smallest key of id and text hash stays; of rows that repeat both, one stays.
    Documents without words all stay.
    """
    keyed, key = with_row_key(docs)
    groups = near_duplicates(keyed.select(F.col(key), "text"), key)
    number = free_name(keyed, "copy")
    keep = groups.where((F.col(key) == F.col("component_id")) | (F.col("n_shingles") == 0)).select(key)
    kept = keyed.join(keep.distinct(), key, "left_semi")
    empty = F.length(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", "")) == 0
    copies = F.when(empty, F.monotonically_increasing_id())
    return kept.withColumn(number, copies).dropDuplicates([key, number]).select(*docs.columns)
