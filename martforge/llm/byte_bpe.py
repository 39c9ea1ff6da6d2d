"""Byte-level BPE encoding and decoding with a sentencepiece model made from a rank file.

The vocabulary of a byte-level BPE tokenizer is a list of byte strings with merge ranks. It is
serialised as a sentencepiece BPE model: each byte becomes one letter, each piece is scored by its
negative rank, and the normaliser changes nothing. Sentencepiece merges the best-scored pair first,
which is the lowest rank first, so its piece ids are the ranks. Texts are split into pre-tokens
first, and no merge crosses them. Decoding looks the bytes of each id up.
"""

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from martforge.llm.frames import small_groups

# How the published vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FIRST_LETTER = 0x100  # byte b is written as the letter U+0100 + b
REMEMBERED_PRE_TOKENS = 250_000
TEXTS_AT_ONCE = 500


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file, in rank order."""
    with open(path, "rb") as file:
        pairs = [line.split() for line in file if line.strip()]
    pieces = {int(rank): base64.b64decode(piece) for piece, rank in pairs}
    if sorted(pieces) != list(range(len(pieces))):
        raise ValueError(f"ranks in {path} are not consecutive")
    return [pieces[rank] for rank in range(len(pieces))]


def as_letters(raw: bytes) -> str:
    return raw.decode("latin-1").translate(LETTERS)


LETTERS = {byte: FIRST_LETTER + byte for byte in range(256)}


def sentencepiece_model(pieces: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the positions in ``pieces``."""
    model = sentencepiece_model_pb2.ModelProto()
    kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
    for rank, piece in enumerate(pieces):
        model.pieces.add(piece=as_letters(piece), score=-float(rank), type=kinds.NORMAL)
    unknown = len(pieces)  # the format needs one; no text reaches it, as every byte is a piece
    model.pieces.add(piece="<unk>", score=0.0, type=kinds.UNKNOWN)
    trainer, normalizer = model.trainer_spec, model.normalizer_spec
    trainer.model_type = sentencepiece_model_pb2.TrainerSpec.BPE
    trainer.vocab_size = unknown + 1
    trainer.unk_id, trainer.bos_id, trainer.eos_id, trainer.pad_id = unknown, -1, -1, -1
    normalizer.name = "identity"
    normalizer.add_dummy_prefix = False
    normalizer.remove_extra_whitespaces = False
    normalizer.escape_whitespaces = False
    return model.SerializeToString()


class Codec:
    """Encodes texts to ids and back for one vocabulary."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = pieces
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(pieces))
        self.split = regex.compile(SPLIT_PATTERN)
        self.known: dict[str, bytes] = {}  # pre-token -> its ids as packed 32-bit integers

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [self.split.findall(text) for text in texts]
        new = set(chain.from_iterable(split)).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_PRE_TOKENS:
            self.known, new = {}, set(chain.from_iterable(split))
        if new:
            letters = [as_letters(token.encode()) for token in new]
            for token, ids in zip(new, self.processor.encode(letters, num_threads=1)):
                self.known[token] = array("i", ids).tobytes()
        packed = (b"".join(map(self.known.__getitem__, pre_tokens)) for pre_tokens in split)
        return [np.frombuffer(ids, dtype=np.int32) for ids in packed]

    def decode(self, ids) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(file_name: str) -> Codec:
    """One codec per worker process, from a rank file that Spark shipped to the executor."""
    return Codec(read_ranks(SparkFiles.get(file_name)))


def ship_ranks(spark: SparkSession, path: str) -> str:
    """Send a rank file to every executor; returns the name that the columns below take."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def token_ids(text: Column, ranks: str) -> Column:
    """Token ids of a text column as array<int>; NULL and empty texts give an empty array."""

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = codec(ranks)
        for texts in small_groups(batches, chars=1_000_000):
            yield pd.Series(own.encode(texts), dtype=object)

    return encode(text)


def decoded_bytes(ids: Column, ranks: str) -> Column:
    """The UTF-8 bytes that an array of token ids stands for; NULL gives no bytes."""

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = codec(ranks)
        for arrays in batches:
            yield pd.Series([own.decode([] if ids is None else ids) for ids in arrays], dtype=object)

    return decode(ids)


ROUND_TRIP = T.StructType([T.StructField("packed_ids", T.BinaryType()), T.StructField("decoded", T.BinaryType())])


def round_trip(text: Column, ranks: str) -> Column:
    """Each text as a token file holds it, and what those tokens decode to.

    ``packed_ids`` are little-endian unsigned 32-bit integers. Both are made in one pass, which moves
    less data than ``token_ids`` and ``decoded_bytes`` one after the other. NULL gives no bytes.
    """

    @F.pandas_udf(ROUND_TRIP)
    def convert(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = codec(ranks)
        for texts in batches:
            rows = []
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                for ids in own.encode([text or "" for text in texts[at:at + TEXTS_AT_ONCE]]):
                    rows.append((ids.astype("<u4").tobytes(), own.decode(ids.tolist())))
            yield pd.DataFrame(rows, columns=ROUND_TRIP.names)

    return convert(text)
