"""Make training sequences from raw documents, one written stage after the other.

Every stage takes the documents its predecessor kept and returns them with the same columns; the
last returns the pieces of the packed sequences. Each row is judged by its own text, also if its id is
null or stands for several texts. Texts that are null or have no letter leave in the
first stage. Extra columns pass through; an empty table passes every stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.llm import decontaminate, exact_dedup, language_id, packing, simhash
from basketlake.llm.jobs import TOKENIZER
from basketlake.llm.text import one_of_each, read_table, unused_name, with_row_key, without
from basketlake.session import job, new_work_folder


def named(docs: DataFrame) -> list[str]:
    """The columns as references that hold for any name, also one with a dot."""
    return [f"`{c}`" for c in docs.columns]


@job
def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents near to one of the languages that the labelled documents are in."""
    rows = docs.select(F.struct("*").alias("row"), F.col("text").alias("text"))
    return language_id.identify(rows, language_id.train(docs)).where("not rejected").select("row.*")


@job
def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of each group of equal texts."""
    rows = with_row_key(docs, key := unused_name(docs, "row"))
    found = exact_dedup.duplicate_groups(rows, key)
    return one_of_each(rows, found.select(F.col("doc_id").alias(key), "kept"), key).select(named(docs))


@job
def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of each group of near copies by SimHash."""
    rows = with_row_key(docs, key := unused_name(docs, "row"), smallest=True)
    found = simhash.near_duplicates(rows, key)
    kept = F.col("doc_id") == F.col("component_id")
    return one_of_each(rows, found.select(F.col("doc_id").alias(key), kept.alias("kept")), key).select(named(docs))


@job
def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not repeat the benchmark."""
    rows = with_row_key(docs, key := unused_name(docs, "row"))
    found = decontaminate.contamination(rows, read_table(spark, sf_dir, "benchmark"), key)
    return without(rows, found.where("contaminated").select(key), key).select(named(docs))


@job
def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences."""
    return packing.pack(packing.pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language ID", known_language),
    ("exact dedup", exact_copies),
    ("SimHash near-dedup", near_copies),
    ("benchmark decontamination", clean_of_benchmarks),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; each one's result is written and read again."""
    folder = new_work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(path := f"{folder}/{number}")
        docs = spark.read.parquet(path)
    return docs
