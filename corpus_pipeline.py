"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before kept and the
folder of the tables, and returns the documents that it keeps, with the columns of
the documents table.  The last stage returns the places of their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txvigil.llm.language import fit_languages, identify_languages
from txvigil.llm.lines import remove_repeated_lines
from txvigil.llm.near_duplicates import keep_one_of_each
from txvigil.llm.packing import pack_documents
from txvigil.llm.queries import tokenizer_path
from txvigil.llm.repeats import remove_repeats
from txvigil.llm.store import bound_batches, read_documents, stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach."""
    bound_batches(spark)
    found = identify_languages(docs, fit_languages(docs.select("text", "lang")))
    return found.where("lang_accepted").select(docs.columns)


def _with_kept_text(cleaned: DataFrame, columns: list[str]) -> DataFrame:
    """Put the cleaned text in place where something was removed, and leave out
    documents of which no word is left."""
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    changed = cleaned.withColumn("text", text).where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(columns)


def first_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that stand earlier."""
    bound_batches(spark)
    return _with_kept_text(remove_repeated_lines(docs), docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    bound_batches(spark)
    return keep_one_of_each(docs)


def first_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the long passages that an earlier one has too."""
    bound_batches(spark)
    return _with_kept_text(remove_repeats(docs), docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048."""
    bound_batches(spark)
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("language identification", known_languages),
    ("line deduplication", first_lines),
    ("near duplicates", one_of_near_copies),
    ("passage deduplication", first_passages),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each result is written and read
    again, so a failed stage starts from the one before."""
    docs = read_documents(spark, folder, *COLUMNS)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
