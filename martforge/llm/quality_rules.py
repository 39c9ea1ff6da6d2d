"""Rule-based quality filter: text statistics and compression bands.

Prose compresses within a narrow band that depends on its length. A text far below the band
repeats itself (templates, loops, keyword lists); a text far above it is close to random
(encoded data, dumps). Where the band lies is measured on the documents themselves, for each length.
Each text is compressed with zstandard as a whole and in fixed chunks, so that a long document
cannot hide bad stretches behind good ones.
"""

from collections import Counter
from collections.abc import Iterator
from math import ceil, floor, inf

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.llm.frames import free_name, stored

MIN_WORDS = 50
MAX_REPEATED_WORDS_PCT = 50
CHUNK_BYTES = 4096
MAX_BAD_CHUNKS_PCT = 20
# Smallest size in bytes, and the widest range of compressed-to-raw ratios accepted from that size
# on, whatever the other documents are like. Shorter texts carry more of the format's fixed cost and
# less to repeat, so their limits are wider.
RATIO_BANDS = [
    (128, 0.30, 1.10),
    (512, 0.28, 0.90),
    (2048, 0.25, 0.75),
    (16384, 0.22, 0.70),
]
# Limits measured per half power of two in length: how far a ratio may lie from the median, in
# distances from the median to the upper quartile. Repetitive texts are common enough to stretch the
# lower quartile. Ratios within a few percent of the median always pass.
BANDS = 64
LEAST_PIECES = 30
SPREADS_BELOW = 3.7
SPREADS_ABOVE = 6
ALWAYS_WITHIN = 0.05
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"

MEASURES = T.StructType(
    [T.StructField(name, T.LongType()) for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_bytes")]
    + [T.StructField("ratio", T.DoubleType()), T.StructField("chunk_ratios", T.ArrayType(T.DoubleType()))])


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    inside = bytearray(len(words))
    for start, window in enumerate(windows):
        if counts[window] > 1:
            inside[start:start + 3] = b"\1\1\1"
    return sum(inside)


def measure(text: str | None, compressor: zstandard.ZstdCompressor) -> tuple:
    """All of ``MEASURES`` for one text; NULL counts as an empty text."""
    text = text or ""
    raw = text.encode()
    words = raw.split()  # bytes split on ASCII white space only
    lines = [line for line in raw.split(b"\n") if line.strip()]

    def ratio(piece: bytes) -> float:
        """0 for a piece too short to judge."""
        return len(compressor.compress(piece)) / len(piece) if len(piece) >= RATIO_BANDS[0][0] else 0.0

    whole = ratio(raw)
    chunks = ([ratio(raw[at:at + CHUNK_BYTES]) for at in range(0, len(raw), CHUNK_BYTES)]
              if len(raw) > CHUNK_BYTES else [whole] * bool(raw))
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)),
            len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), len(raw), whole, chunks)


@F.pandas_udf(MEASURES)
def text_measures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    compressor = zstandard.ZstdCompressor(level=3)
    for texts in batches:
        yield pd.DataFrame([measure(text, compressor) for text in texts], columns=MEASURES.names)


def fails_base_rules(m: Column) -> Column:
    return ((m["n_words"] < MIN_WORDS)
            | (100 * m["n_repeat_words"] > MAX_REPEATED_WORDS_PCT * m["n_words"]))


def band(size: Column) -> Column:
    """The length band of a piece: two for each power of two."""
    return F.floor(2 * F.log2(size + 0.5)).cast("int")


def chunks(m: Column) -> Column:
    """Length band and ratio of each chunk; only the last can be shorter than the others."""
    last = F.size(m["chunk_ratios"]) - 1
    return F.transform(m["chunk_ratios"], lambda ratio, at: F.struct(
        band(F.when(at < last, CHUNK_BYTES).otherwise(m["n_bytes"] - CHUNK_BYTES * last)).alias("band"),
        ratio.alias("ratio")))


def quantile(pieces: pd.DataFrame, share: float) -> float:
    """A quantile of ascending ``ratio``s that occur ``n`` times each, between its two neighbours."""
    until = pieces["n"].cumsum().to_numpy()
    place = share * (until[-1] - 1)
    below, above = (pieces["ratio"].iloc[int(np.searchsorted(until, at, side="right"))] for at in (floor(place), ceil(place)))
    return float(below + (above - below) * (place - floor(place)))


def ratio_limits(measured: DataFrame) -> list[tuple[float, float]]:
    """The lowest and highest accepted ratio of each length band.

    ``measured`` has ``text_hash`` and the measures ``m`` of each document. Whole texts and chunks
    count alike, copies of a text once, and texts that fail the base rules not at all. A band of few
    pieces is measured together with its neighbours. Only a table of fewer than ``LEAST_PIECES`` pieces
    has nothing to measure, and keeps the widest limits.
    """
    m = F.col("m")
    whole = F.array(F.struct(band(m["n_bytes"]).alias("band"), m["ratio"].alias("ratio")))
    pieces = F.when(F.size(m["chunk_ratios"]) > 1, F.concat(whole, chunks(m))).otherwise(whole)
    counted = (measured.where(~fails_base_rules(m)).select("text_hash", F.posexplode(pieces).alias("at", "piece"))
               .select("text_hash", "at", "piece.*").where("ratio > 0").distinct()
               .groupBy("band", F.round("ratio", 3).alias("ratio")).agg(F.count("*").alias("n")))
    pieces = counted.toPandas().sort_values("ratio")  # one row per band and thousandth, however many documents
    usual = {}
    # Ratios fall with length: those of other bands are shifted by the difference that length makes.
    trend = np.poly1d(np.polyfit(pieces["band"], pieces["ratio"], min(2, pieces["band"].nunique() - 1),
                                 w=np.sqrt(pieces["n"]))) if len(pieces) else None
    for at in range(BANDS):
        for reach in range(BANDS if trend is not None else 0):  # take in neighbouring bands until there are enough pieces
            near = pieces[(pieces["band"] - at).abs() <= reach]
            if near["n"].sum() >= LEAST_PIECES:
                near = near.assign(ratio=near["ratio"] + trend(at) - trend(near["band"])).sort_values("ratio")
                usual[at] = quantile(near, 0.5), quantile(near, 0.75)
                break
    limits = []
    for at in range(BANDS):
        low, high = next(((low, high) for least, low, high in reversed(RATIO_BANDS) if 2 ** (at / 2) >= least), (0.0, inf))
        if at in usual:
            median, upper = usual[at]
            low = max(low, median - max(SPREADS_BELOW * (upper - median), ALWAYS_WITHIN * median))
            high = min(high, median + max(SPREADS_ABOVE * (upper - median), ALWAYS_WITHIN * median))
        limits.append((low, high))
    return limits


def judged(m: Column, limits: list[tuple[float, float]]) -> dict[str, Column]:
    """Chunk counts and verdicts for the measures ``m`` of a document."""
    lows, highs = (F.array(*map(F.lit, side)) for side in zip(*limits))
    too_low = lambda at, ratio: (ratio > 0) & (ratio < F.get(lows, at))
    too_high = lambda at, ratio: ratio > F.get(highs, at)
    count = lambda test: F.size(F.filter(chunks(m), lambda c: test(c["band"], c["ratio"]))).cast("long")
    n_chunks = F.size(m["chunk_ratios"]).cast("long")
    wrong = lambda test: test(band(m["n_bytes"]), m["ratio"]) | (100 * count(test) > MAX_BAD_CHUNKS_PCT * n_chunks)
    return {"n_chunks": n_chunks, "n_repetitive_chunks": count(too_low), "n_random_chunks": count(too_high),
            "ratio": m["ratio"], "repetitive": wrong(too_low), "random": wrong(too_high)}


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the text measures, ``base_failed`` and ``kept``.

    Words are runs of anything but ASCII white space. ``base_failed`` marks texts of fewer than
    ``MIN_WORDS`` words or mostly made of repeated three-word windows. Other texts are kept unless
    the compression bands find them repetitive or random. NULL and empty texts have no words and
    fail. Repeated rows are judged one by one; other columns are not read.
    """
    measured = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), text_measures("text").alias("m")),
                      "text-measures")
    m = F.col("m")
    return (measured.select("doc_id", *[m[name].alias(name) for name in MEASURES.names[:6]],
                            *[c.alias(name) for name, c in judged(m, ratio_limits(measured)).items()],
                            fails_base_rules(m).alias("base_failed"))
            .withColumn("kept", ~F.col("base_failed") & ~F.col("repetitive") & ~F.col("random")))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns.

    Each text is measured once and stored with its measures: in one plan, Spark would measure it anew
    for the limits and for the verdict.
    """
    name = free_name(docs, "measured")
    measured = stored(docs.withColumn(name, text_measures("text")), "measured-documents")
    m = F.col(name)
    verdict = judged(m, ratio_limits(measured.select(F.xxhash64("text").alias("text_hash"), m.alias("m"))))
    return measured.where(~fails_base_rules(m) & ~verdict["repetitive"] & ~verdict["random"]).drop(name)
