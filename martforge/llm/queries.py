"""Jobs over a folder of tables: each applies one operator to the whole documents table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm import (byte_bpe, decontamination, licenses, main_text, merkle, ngram_join, passages,
                           personal_data, quality_classifier, quality_rules, sharding, token_alignment)
from martforge.llm.frames import documents, lower_ascii

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
ALIGNED_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
SHARDS = [f"shard-{number:03d}" for number in range(64)]


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document, and whether the quality rules keep it."""
    return quality_rules.judge_quality(documents(spark, tables_dir))


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded to token ids and decoded again: token count and digests of both."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = byte_bpe.ship_ranks(spark, os.path.join(folder, RANK_FILE))
    done = documents(spark, tables_dir).select("doc_id", byte_bpe.round_trip(F.col("text"), ranks).alias("t"))
    return done.select("doc_id", (F.octet_length("t.packed_ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("t.packed_ids", 256).alias("ids_sha256"), F.sha2("t.decoded", 256).alias("decoded_sha256"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document: counts per kind, and all spans as text."""
    found = personal_data.find_personal_data(documents(spark, tables_dir))

    def listed(spans: Column) -> Column:
        names = F.array(*map(F.lit, personal_data.KINDS))
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("exact", lambda s: s["kind"] == personal_data.KINDS.index(kind))).cast("long")

    counts = [count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("exact")), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("exact", "added"))).alias("spans"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, and the items they come from."""
    found = decontamination.find_test_passages(
        documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    found = found.withColumn("exact", F.filter("matches", lambda m: m["exact"]))
    covered = F.flatten(F.transform("exact", lambda m: F.sequence(m["start"], m["end"] - 1)))
    items = F.array_sort(F.array_distinct(F.array_compact(F.col("exact.item_id"))))
    return found.select(
        "doc_id", "n_words", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("exact") > 0).alias("contaminated"),
        (F.size("matches") - F.size("exact")).cast("long").alias("n_near_matches"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of near duplicates."""
    return ngram_join.near_duplicates(documents(spark, tables_dir))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the quality score of a network trained on the labelled ones."""
    docs = documents(spark, tables_dir)
    network = quality_classifier.train_network(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality_classifier.score_quality(docs, network).withColumn(
        "predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))


def shard_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its slot and one of 64 shards."""
    return sharding.place_documents(documents(spark, tables_dir), SHARDS)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the license notices found in it."""
    return licenses.scan_licenses(documents(spark, tables_dir))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of a document that an earlier document has too."""
    return passages.repeated_passages(documents(spark, tables_dir))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page, and its length."""
    texts = main_text.extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its digest, its proof up to the root of the whole table, and a test of the proof.

    The test lower-cases the texts of a fifth of the documents: ``verified`` tells whether the digest
    that such a text leads to is still the root.
    """
    chosen = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    changed = merkle.row_digest(*[lower_ascii(F.col(f)) if f == "text" else F.col(f) for f in merkle.FIELDS])
    docs = documents(spark, tables_dir).withColumn("changed_leaf", F.when(chosen, changed))
    proved = merkle.dataset_proofs(docs, keep=("changed_leaf",))
    siblings = F.array_join(F.transform("steps", lambda step: F.concat(step["before"], step["after"])), "")
    return proved.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        merkle.folded(F.col("steps"), F.coalesce("changed_leaf", "leaf")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def token_alignments(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every document, and how common their pairings are."""
    paths = [os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name) for name in ALIGNED_FILES]
    digest = lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    return token_alignment.align_tokens(documents(spark, tables_dir), *paths, describe=digest).withColumnRenamed(
        "groups", "groups_sha256")
