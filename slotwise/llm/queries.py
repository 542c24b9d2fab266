"""The training-data operators applied to the stored tables.

Each function takes ``(spark, root)`` and covers all of its table. Where an
operator returns texts or spans, the function sums them up in digests, so
that results can be compared without storing the corpus again.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm import (decontamination, languages, licenses, likelihood, near_duplicates, packing, phrases, quality, repeats,
                          secrets, toxicity, whitening)
from slotwise.sources.tables import table_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def id_remainder(divisor: int) -> Column:
    """A document's fixed share of the corpus: the CRC-32 of its id as text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def tokenizer_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_pieces(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(table(spark, root, "documents"), tokenizer_file(tokenizers))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near-duplicates, named by the group's least doc_id."""
    return near_duplicates.group_near_duplicates(table(spark, root, "documents")).select("doc_id", "group_id")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """All licence notices with their family."""
    return licenses.find_notices(table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted languages; a third of the documents is held out from training."""
    documents = table(spark, root, "documents")
    held_out = F.coalesce(id_remainder(3) == 1, F.lit(False))
    found = languages.identify_languages(documents, documents.where(id_remainder(3) != 1))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "doubtful")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdicts."""
    return quality.score_quality(table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, small edits included."""
    return decontamination.find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document occurs elsewhere too, and a digest of what is left."""
    found = repeats.remove_repeats(table(spark, root, "documents"), result=lambda kept: F.sha2(kept, 256))
    return found.withColumnRenamed("kept", "kept_sha256")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores; a fifth of the documents is held out from training."""
    documents = table(spark, root, "documents")
    scores = toxicity.score_toxicity(documents, documents.where(id_remainder(5) != 0), table(spark, root, "labels"))
    return scores.select("doc_id", F.coalesce(id_remainder(5) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of secrets; ``base_sha256`` covers those that a pattern found."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter("spans", lambda s: s["kind"] != "random")
    return secrets.find_secrets(table(spark, root, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(by_pattern), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """One row for each embedding and component, over entries rounded down to steps of 1/1024.

    ``deviation`` is the exact squared distance from the mean, times the squared number of rows.
    """
    entries = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    vectors = table(spark, root, "embeddings").where(whitening.usable(F.col("embedding")))
    found = whitening.whiten(vectors.select("vec_id", entries.alias("vector")))
    apart = F.zip_with("vector", "sums", lambda x, s: F.col("n") * x - s)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: total + x * x)
    return found.select("vec_id", "n", deviation.alias("deviation"), "explained", "identity_error",
                        F.posexplode("whitened").alias("i", "whitened")).select(
        "vec_id", (F.col("i") + 1).alias("component"), "n", "deviation", "whitened",
        F.get("explained", F.col("i")).alias("explained"), "identity_error")


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The leading collocations of each language."""
    return phrases.find_phrases(table(spark, root, "documents"))


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is; a seventh of them is held out from training."""
    held_out = id_remainder(7) == 2
    found = likelihood.score_texts(table(spark, root, "documents"), ~held_out)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")
