"""How the tokens of two tokenizers lie over each other, and how common each pairing is.

Texts are encoded by a byte-level BPE of the ``tokenizers`` library (A) and by a sentencepiece BPE (B),
which puts a space before each text; A gets the same space. The character offsets that A reports and
the spans in B's protos are coarse: where several tokens share a character, or stand for single bytes of one,
they don't say which bytes each token has. There the decoded bytes of the tokens place the cuts.

Neither tokenizer merges across the space between two words, so words are aligned once and remembered.
"""

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
import tokenizers
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.llm.frames import small_groups, stored

WORD_START = re.compile(r"(?<=\S)(?= \s*\S)")
REMEMBERED_CHARS = 4_000_000
BLOCK_CHARS = 20_000
# Pairs whose counts every worker holds (12 bytes each). Rarer ones are looked up with a join.
FREQUENT_PAIRS = 2_000_000

ALIGNED = T.StructType([
    T.StructField("n_a", T.LongType()), T.StructField("n_b", T.LongType()),
    T.StructField("groups", T.StringType()), T.StructField("n_groups", T.LongType()),
    T.StructField("pairs", T.ArrayType(T.LongType())), T.StructField("times", T.ArrayType(T.IntegerType()))])
LOOKED_UP = T.StructType([
    T.StructField("best", T.LongType()), T.StructField("total", T.LongType()),
    T.StructField("rare", T.ArrayType(T.LongType())), T.StructField("rare_times", T.ArrayType(T.IntegerType()))])


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write bytes with: printable Latin-1 as it is, the rest from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Aligner:
    """Aligns texts for one pair of tokenizers."""

    def __init__(self, path_a: str, path_b: str):
        self.a = tokenizers.Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        letters, special = byte_letters(), self.a.get_added_tokens_decoder()
        self.bytes_a = [b"" if i in special else bytes(map(letters.__getitem__, self.a.id_to_token(i)))
                        for i in range(self.a.get_vocab_size())]
        pieces = list(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        if any(re.search("[^▁]▁", piece) for piece in pieces):
            raise ValueError(f"{path_b} has pieces that reach over the start of a word")
        self.single_byte = np.array([self.b.is_byte(i) for i in range(len(pieces))])
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if single else piece.replace("▁", " ").encode()
                        for piece, single in zip(pieces, self.single_byte)]
        self.lengths_a, self.lengths_b = (np.array([*map(len, own)]) for own in (self.bytes_a, self.bytes_b))
        # Every id with what may follow it: another of its group, the ids of B, or the next group.
        self.names = np.array([f"{i}{mark}" for i in range(max(len(self.bytes_a), len(pieces))) for mark in ",|;"], dtype=object)
        # Word -> its groups as text, its links as packed integers and its number of A tokens; None if it can't be had.
        self.known: dict[str, tuple[str, bytes, int] | None] = {}
        self.known_chars = 0

    def align(self, texts: list[str]) -> list[tuple[str, bytes, int] | None]:
        """For each text its groups, links and number of A tokens; None if it has no tokens."""
        split = [WORD_START.split(" " + text) if text else [] for text in texts]
        new = set(chain.from_iterable(split)).difference(self.known)
        if self.known_chars + sum(map(len, new)) > REMEMBERED_CHARS:
            self.known, self.known_chars, new = {}, 0, set(chain.from_iterable(split))
        self.known_chars += sum(map(len, new))
        self.learn(new)
        return [self.joined([*map(self.known.__getitem__, words)]) for words in split]

    @staticmethod
    def joined(words: list) -> tuple[str, bytes, int] | None:
        if not words or None in words:
            return None
        groups, links, counts = zip(*words)
        return "".join(groups)[:-1], b"".join(links), sum(counts)

    def learn(self, words: Iterable[str]) -> None:
        """Align words and remember them. Many are encoded as one text, as no token reaches from one into the next."""
        block: list[str] = []
        size = 0
        for word in words:
            if "▁" in word:  # B reads this letter as a space
                self.known[word] = None
                continue
            block.append(word)
            size += len(word)
            if size > BLOCK_CHARS or word[-1].isspace():  # white space would join that of the next word
                self.learn_block(block)
                block, size = [], 0
        if block:
            self.learn_block(block)

    def learn_block(self, words: list[str]) -> None:
        text = "".join(words)
        encoded = self.a.encode(text, add_special_tokens=False)
        ids_a, offsets = np.array(encoded.ids), np.array(encoded.offsets)
        pieces = self.b.encode(text[1:], return_type="proto").pieces  # B adds the first space itself
        ids_b, spans = np.array([(piece.id, piece.end) for piece in pieces]).T
        raw = text.encode()
        if not (b"".join(map(self.bytes_a.__getitem__, encoded.ids)) == raw
                == b"".join(map(self.bytes_b.__getitem__, ids_b.tolist()))):
            if len(words) == 1:
                self.known[text] = None
            else:
                for word in words:
                    self.learn_block([word])
            return

        points = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
        widths = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        byte_at = np.concatenate([[0], np.cumsum(widths)])
        shared = np.append(offsets[1:, 0] < offsets[:-1, 1], False)  # the next token has a part of this one's last character
        ends_a = np.where(shared, np.cumsum(self.lengths_a[ids_a]), byte_at[offsets[:, 1]])
        ends_b = np.where(self.single_byte[ids_b], np.cumsum(self.lengths_b[ids_b]), spans + 1)

        # Between two neighbouring cuts lies one token of each: a link. Cuts of both end a group.
        cuts = np.union1d(ends_a, ends_b)
        at_a, at_b = np.searchsorted(ends_a, cuts), np.searchsorted(ends_b, cuts)
        links = ids_a[at_a] << 32 | ids_b[at_b]
        both = (ends_a[at_a] == cuts) & (ends_b[at_b] == cuts)
        last_a, last_b = np.zeros(len(ids_a), dtype=int), np.zeros(len(ids_b), dtype=int)
        last_a[at_a[both]], last_b[at_b[both]] = 1, 2
        # The ids as written: group by group, those of A before those of B.
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b // 2) - last_b // 2
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        names = self.names[np.concatenate([3 * ids_a + last_a, 3 * ids_b + last_b])[order]].tolist()

        word_ends = byte_at[np.cumsum([*map(len, words)])]
        until_a, until_b, until_link = (np.searchsorted(ends, word_ends) + 1 for ends in (ends_a, ends_b, cuts))
        until_name = (until_a + until_b).tolist()
        packed, until_link = links.tobytes(), (8 * until_link).tolist()
        counts = np.diff(until_a, prepend=0).tolist()
        for word, count, link, next_link, name, next_name in zip(
                words, counts, [0, *until_link], until_link, [0, *until_name], until_name):
            self.known[word] = "".join(names[name:next_name]), packed[link:next_link], count


@lru_cache(maxsize=2)
def aligner(file_a: str, file_b: str) -> Aligner:
    """One aligner per worker process, from tokenizer files that Spark shipped to the executor."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
    return Aligner(SparkFiles.get(file_a), SparkFiles.get(file_b))


def aligned(text: Column, file_a: str, file_b: str) -> Column:
    """The alignment of each text: tokens, groups, and its different links with how often each occurs."""

    @F.pandas_udf(ALIGNED)
    def align(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = aligner(file_a, file_b)
        for texts in small_groups(batches, chars=1_000_000):
            rows = []
            for found in own.align(texts):
                groups, links, n_a = found or ("", b"", 0)
                pairs, times = np.unique(np.frombuffer(links, dtype=np.int64), return_counts=True)
                n_groups = groups.count(";") + 1 if groups else 0
                # Every cut ends one link, and the cuts of both are counted once.
                n_b = len(links) // 8 + n_groups - n_a
                rows.append((n_a, n_b, groups, n_groups, pairs.tolist(), times.tolist()))
            yield pd.DataFrame(rows, columns=ALIGNED.names)

    return align(text)


def pair_counts(documents: DataFrame) -> DataFrame:
    """How many documents link each ``pair``, and whether no pair of the same A token has more (``best``)."""
    counts = documents.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))
    counts = stored(counts, "token-pairs")
    token = F.shiftright("pair", 32)
    highest = counts.groupBy(token.alias("token")).agg(F.max("docs").alias("highest"))  # one row per vocabulary entry
    return stored(counts.join(F.broadcast(highest), token == F.col("token"))
                  .select("pair", "docs", (F.col("docs") == F.col("highest")).alias("best")), "token-pairs")


def frequent_pairs(counts: DataFrame, at_most: int) -> tuple[int, pd.DataFrame]:
    """The least count from which on there are no more than ``at_most`` pairs, and those pairs in order."""
    sizes = counts.groupBy(F.floor(F.log2("docs")).alias("power")).count().orderBy(F.desc("power")).collect()
    total, least = 0, 1 << 62
    for power, size in sizes:  # one row per power of two
        total += size
        if total > at_most:
            break
        least = 1 << power
    return least, counts.where(F.col("docs") >= least).toPandas().sort_values("pair")


def look_up(documents: DataFrame, frequent: pd.DataFrame) -> Column:
    """Sums over the links of a document whose counts are in ``frequent``, and its other links."""
    shipped = documents.sparkSession.sparkContext.broadcast(
        (frequent["pair"].to_numpy(), frequent["docs"].to_numpy(), frequent["best"].to_numpy()))

    @F.pandas_udf(LOOKED_UP)
    def add_up(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        known, docs, best = shipped.value
        for pairs_of, times_of in batches:
            rows = []
            for pairs, times in zip(pairs_of, times_of):
                at = np.searchsorted(known, pairs)
                found = np.zeros(len(pairs), dtype=bool)
                inside = at < len(known)
                found[inside] = known[at[inside]] == pairs[inside]
                at, held = at[found], times[found].astype(np.int64)
                rows.append((held[best[at]].sum(), (held * docs[at]).sum(), pairs[~found], times[~found]))
            yield pd.DataFrame(rows, columns=LOOKED_UP.names)

    return add_up("pairs", "times")


def align_tokens(docs: DataFrame, path_a: str, path_b: str, frequent: int = FREQUENT_PAIRS,
                 describe: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """``doc_id`` and the alignment of every document.

    ``groups`` lists the smallest stretches that both tokenizers cut out, as ``a1,a2|b1;a3|b2,b3`` in
    token ids. ``n_links`` counts the pairs of tokens that share bytes. A pair's count is the number of
    documents that link it: ``count_sum`` adds it up over the links, and ``n_best`` tells how many links
    are the most common one of their A token. Texts that are NULL or empty, or that a tokenizer doesn't
    give back byte by byte, have no tokens: zeros and ''. Texts count whole, and every row is a document
    of its own, also where ids repeat. Other columns are ignored.

    The groups of a text take several times its space: ``describe`` may turn them into something
    shorter, such as a digest, before they are stored.
    """
    spark = docs.sparkSession
    for path in (path_a, path_b):
        spark.sparkContext.addFile(path)
    found = aligned(F.col("text"), os.path.basename(path_a), os.path.basename(path_b))
    documents = stored(docs.select("doc_id", found.alias("found")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "found.*").withColumn(
        "groups", describe(F.col("groups"))), "aligned-tokens")

    counts = pair_counts(documents)
    least, known = frequent_pairs(counts, frequent)
    summed = stored(documents.select("row", look_up(documents, known).alias("sums")).select("row", "sums.*"), "token-sums")
    rare = (summed.select("row", F.explode(F.arrays_zip("rare", "rare_times")).alias("link"))
            .select("row", F.col("link.rare").alias("pair"), F.col("link.rare_times").alias("times"))
            .join(counts.where(F.col("docs") < least), "pair").groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("rare_best"),
                 F.sum(F.col("times") * F.col("docs")).alias("rare_total")))
    sums = summed.join(rare, "row", "left").select(
        "row", (F.col("best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("total") + F.coalesce("rare_total", F.lit(0))).alias("count_sum"))
    return documents.join(sums, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", (F.col("n_a") + F.col("n_b") - F.col("n_groups")).alias("n_links"),
        "n_best", "count_sum", "groups")
