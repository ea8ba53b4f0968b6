"""The operators applied to a folder's tables with production parameters.

Each function takes the session and a folder that holds one Parquet dataset for
each table, and returns a lazy result over all documents.
"""

from __future__ import annotations

import hashlib
import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txvigil.llm.bpe import encode_decode
from txvigil.llm.language import fit_languages, identify_languages
from txvigil.llm.licenses import NOTICES, scan_licenses
from txvigil.llm.lines import remove_repeated_lines
from txvigil.llm.manifest import fold, leaf_digest, manifest, siblings_digest
from txvigil.llm.near_duplicates import near_duplicate_groups
from txvigil.llm.packing import pack_documents
from txvigil.llm.quality_model import fit_quality, quality_score
from txvigil.llm.quality_rules import judge_quality
from txvigil.llm.repeats import remove_repeats
from txvigil.llm.resampling import draw_by_weight, importance_weights
from txvigil.llm.sharding import balanced_shards
from txvigil.llm.statistics import COUNTS, with_statistics
from txvigil.llm.store import read_documents, stored
from txvigil.sources.tables import table_path

CAPITALS, SMALL = string.ascii_uppercase, string.ascii_lowercase
MAIN_NOTICES = ("gnu general public license", "apache license", "cc by", "mit license")


def fold_of(folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two of three folds."""
    docs = read_documents(spark, folder, "doc_id", "text", "lang")
    model = fit_languages(docs.where(fold_of(3) != 1).select("text", "lang"))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold_of(3) == 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_accepted").alias("accepted"))


def sharding_job(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards of equal row counts that keep equal texts together."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = read_documents(spark, folder).select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64("text").alias("text_hash"))
    docs = stored(docs, "shard-documents")
    placed = balanced_shards(docs, "text_hash", ["text_hash", "doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def quality_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that a document is of good quality, learned from the labels of
    four of five folds."""
    counted = stored(with_statistics(read_documents(spark, folder), "doc_id"), "document-counts")
    labels = spark.read.parquet(table_path(folder, "labels")).select("doc_id", F.col("quality").alias("label")).where(fold_of(5) != 0)
    model = fit_quality(counted.join(labels, "doc_id").select(*COUNTS, "label"))
    scored = counted.select("doc_id", (fold_of(5) == 0).alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in sequences of 2048."""
    return pack_documents(read_documents(spark, folder), tokenizer_path("byte_bpe_50k.json"))


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents kept by weighed quality rules, after a base filter on length
    and repeated phrases."""
    judged = judge_quality(read_documents(spark, folder))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("good")).alias("kept"), "p_good", "votes",
    )


def encoding_job(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of their decoded text."""
    outputs = {
        "n_tokens": (T.LongType(), lambda ids, text: len(ids) // 4),
        "ids_sha256": (T.StringType(), lambda ids, text: hashlib.sha256(ids).hexdigest()),
        "decoded_sha256": (T.StringType(), lambda ids, text: hashlib.sha256(text.encode()).hexdigest()),
    }
    return encode_decode(read_documents(spark, folder), tokenizer_path("word_bpe_49k.json"), outputs)


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies."""
    return near_duplicate_groups(read_documents(spark, folder)).select("doc_id", "n_shingles", "component_id")


def repeated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that stand earlier in the corpus."""
    return remove_repeated_lines(read_documents(spark, folder)).select("doc_id", "n_lines", "n_removed", "kept_text")


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps once passages of earlier documents are gone."""
    return remove_repeats(read_documents(spark, folder)).select("doc_id", "n_words", "n_removed", "kept_sha256")


def resampling_job(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the longer documents, drawn towards the benchmark's texts."""
    target = spark.read.parquet(table_path(folder, "benchmark")).select("text")
    weighed = stored(importance_weights(read_documents(spark, folder), target), "document-weights")
    return draw_by_weight(weighed, "doc_id", percent=25).select("doc_id", "n_features", "weight", "score", "rank")


def manifest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's digests and proof in the manifest.

    As a trial of the proofs, a fifth of the documents is checked with its capitals
    made small; those that had any no longer lead to the root.
    """
    docs = read_documents(spark, folder, "doc_id", "source", "lang", "n_chars", "text")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = leaf_digest([*fields, F.translate("text", CAPITALS, SMALL)])
    leaf = leaf_digest([*fields, F.col("text")])
    shown = F.when(fold_of(5) == 0, changed)
    leaves = stored(docs.select("doc_id", "source", leaf.alias("leaf"), shown.alias("shown")), "manifest-leaves")
    proved = manifest(leaves, "source", ["doc_id"], "leaf")
    folded = fold(F.coalesce("shown", "leaf"), F.col("path"))
    found = proved.select("doc_id", "leaf", "subroot", "root", siblings_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def licenses_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document, those of the main licences apart."""
    scanned = scan_licenses(read_documents(spark, folder))
    main = F.filter("notices", lambda notice: notice["phrase"].isin(*MAIN_NOTICES))
    names = F.create_map(*(F.lit(x) for phrase in MAIN_NOTICES for x in (phrase, NOTICES[phrase])))
    words = F.transform("main", lambda notice: notice["word"])
    return scanned.withColumn("main", main).select(
        "doc_id", "n_words", F.size("main").cast("long").alias("n_base"), F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("main", lambda notice: names[notice["phrase"]]))), ",").alias("base_labels"),
        F.array_join("licenses", ",").alias("labels"), F.col("openness").alias("score"), "notices",
    )
