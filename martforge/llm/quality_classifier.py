"""A small convolutional network over bytes that scores the quality of whole texts.

Filters of eight bytes slide over overlapping chunks that together cover the text. Each filter's
strongest response in a chunk is kept, the responses are averaged over the chunks, and a logistic
unit turns them into one probability. As the input is single bytes, a filter is a table of one
weight per place and byte value, and a convolution is a sum of table rows.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FILTERS = 16
WIDTH = 8
CHUNK = 512
STEP = CHUNK - WIDTH + 1  # chunks overlap so that every window of bytes lies in one of them
TRAINING_DOCUMENTS_PER_LABEL = 600
LONGEST_TRAINING_TEXT = 8000
EPOCHS = 12
RATE = 0.01


class ByteNetwork:
    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        self.filters = random.normal(0, 0.15, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.bias = np.zeros(FILTERS, np.float32)
        self.combine = random.normal(0, 0.3, FILTERS).astype(np.float32)
        self.offset = np.zeros(1, np.float32)

    def pool(self, raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text's bytes, and per chunk and filter the strongest response and where it begins."""
        data = np.frombuffer(raw.ljust(WIDTH, b"\0"), np.uint8)
        n = len(data) - WIDTH + 1
        tops, places = [], []
        for begin in range(0, n, STEP):
            end = min(begin + STEP, n)
            response = self.filters[0][data[begin:end]]
            for at in range(1, WIDTH):
                response += self.filters[at][data[begin + at:end + at]]
            places.append(response.argmax(axis=0) + begin)
            tops.append(response.max(axis=0))
        return data, np.array(tops), np.array(places)

    def score(self, text: str | None) -> float:
        _, tops, _ = self.pool((text or "").encode())
        hidden = np.maximum(tops + self.bias, 0).mean(axis=0)
        return float(1 / (1 + np.exp(-np.clip(hidden @ self.combine + self.offset[0], -30, 30))))

    def train(self, texts: list[str], labels: list[int], seed: int = 0) -> None:
        """Fit all weights with Adam, one step per 16 texts."""
        weights = [self.filters, self.bias, self.combine, self.offset]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        random, step = np.random.default_rng(seed), 0
        raws = [text.encode() for text in texts]
        for _ in range(EPOCHS):
            order = random.permutation(len(raws))
            for batch in np.split(order, range(16, len(order), 16)):
                slopes = [np.zeros_like(w) for w in weights]
                for i in batch:
                    data, tops, places = self.pool(raws[i])
                    active = tops + self.bias > 0
                    hidden = np.where(active, tops + self.bias, 0).mean(axis=0)
                    error = 1 / (1 + np.exp(-np.clip(hidden @ self.combine + self.offset[0], -30, 30))) - labels[i]
                    back = active * (error * self.combine / len(tops))
                    for at in range(WIDTH):
                        np.add.at(slopes[0][at], (data[places + at], np.arange(FILTERS)), back)
                    slopes[1] += back.sum(axis=0)
                    slopes[2] += error * hidden
                    slopes[3] += error
                step += 1
                for weight, slope, mean, square in zip(weights, slopes, means, squares):
                    slope /= len(batch)
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope * slope - square)
                    weight -= (RATE * mean / (1 - 0.9 ** step)
                               / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-7)).astype(np.float32)


def is_held_out(doc_id):
    """Rows whose labels are never learned from: a third of all, by a checksum of the id."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3)) == 1


def train_network(docs: DataFrame, labels: DataFrame) -> ByteNetwork:
    """A network fitted to ``labels.quality``.

    It learns from at most ``TRAINING_DOCUMENTS_PER_LABEL`` texts of each label and of at most
    ``LONGEST_TRAINING_TEXT`` characters, picked by a hash of the id from the rows that are not held
    out. Without labelled texts it stays as it was drawn. The texts are picked by their ids alone, and
    only those picked leave their tasks.
    """
    short = docs.where(F.length("text") <= LONGEST_TRAINING_TEXT)
    usable = (labels.select("doc_id", "quality").where("quality IN (0, 1)").where(~is_held_out(F.col("doc_id")))
              .join(short.select("doc_id"), "doc_id"))

    def sample(quality: int) -> list:
        picked = (usable.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"))
                  .limit(TRAINING_DOCUMENTS_PER_LABEL).distinct())
        return (short.select("doc_id", "text").join(F.broadcast(picked), "doc_id").orderBy(F.xxhash64("doc_id"), "text")
                .limit(TRAINING_DOCUMENTS_PER_LABEL).select("text", "quality").collect())

    samples = [sample(0), sample(1)]
    rows = samples[0] + samples[1]
    network = ByteNetwork()
    if rows:
        network.train([r.text for r in rows], [r.quality for r in rows])
    return network


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, and ``score`` from 0 to 1 (higher is better).

    Every text is scored whole; NULL counts as empty. A row without an id is not held out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf(T.DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(text) for text in texts], dtype=float)

    return docs.select("doc_id", F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                       score("text").alias("score"))
