"""Exact duplicates of texts, safe for texts that make up much of the table.

Combining goes in three steps: each task first merges the equal texts it read, then groups
salted by task merge what the tasks left, then the winners of the salts are combined. All three
compare whole texts; the digest only deals rows out. So a text repeated in a third of all rows
reaches a reducer as one row for each task at most, spread over the salts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.llm.text import ascii_lower, or_empty, settle


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    salts: int = 16,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """One row per document: doc_id, digest, keep_id, group_size, kept.

    Texts are equal when identical after lower-casing A-Z. Of equal texts the largest id stays
    (``keep_id``). A null text counts as empty, and empty texts are equal. A null id never wins
    over another; a group of null ids only has a null ``keep_id`` and all of it stays. Rows that
    repeat the winning id all stay, as they are the same document. Other columns are ignored. An
    empty table gives no rows. Texts that share a digest without being equal stay apart.
    """
    texts = documents.select(
        F.col(id_column).alias("doc_id"), ascii_lower(or_empty(F.col(text_column))).alias("text")
    ).withColumn("digest", digest(F.col("text")))
    salted = texts.groupBy("digest", "text", (F.spark_partition_id() % salts).alias("salt")).agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    whole = salted.groupBy("digest", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    groups = settle(
        whole.groupBy("digest").agg(
            F.max("keep_id").alias("keep_id"),
            F.sum("group_size").alias("group_size"),
            F.count("*").alias("texts"),
        )
    )
    mixed = groups.where("texts > 1").select("digest")
    members = texts.select("doc_id", "digest").join(groups.drop("texts"), "digest")
    if not mixed.isEmpty():
        clashing = texts.join(mixed, "digest", "left_semi")
        own = whole.join(mixed, "digest", "left_semi")
        members = members.join(mixed, "digest", "left_anti").unionByName(
            clashing.join(own, ["digest", "text"]).drop("text")
        )
    return members.select(
        "doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    )
