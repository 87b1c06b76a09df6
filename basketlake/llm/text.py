"""Column expressions the text operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.session import shared_folder


def or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; ``lower`` does just that to pure ASCII, and faster."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def fold(key: Column, folds: int) -> Column:
    """A stable fold number from 0 to folds - 1 for each row, from the CRC-32 of its key as text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % folds


def settle(frame: DataFrame) -> DataFrame:
    """Compute once and cut the lineage, in the checkpoint folder that all executors share."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sized_broadcast(frame: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """Broadcast a narrow table if it has at most ``rows`` rows; beyond that joins shuffle."""
    return F.broadcast(frame) if frame.count() <= rows else frame


def unused_name(frame: DataFrame, name: str) -> str:
    """``name``, with as many underscores after it as no column of the table has, in upper or lower case."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_row_key(
    documents: DataFrame, key: str, smallest: bool = False, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The documents with a new column ``key``, never null, that only rows with the same id and text share.

    It is the id if no id is null or repeated. Otherwise it sorts like the id, and a null id comes
    after all others in a search for the largest key or, if asked, for the ``smallest``.
    """
    name = F.col(id_column)
    unclear = documents.groupBy(name).agg(F.count("*").alias("_rows")).where(name.isNull() | (F.col("_rows") > 1))
    if unclear.isEmpty():
        return documents.withColumn(key, name)
    return documents.withColumn(
        key, F.struct((name.isNull() == F.lit(smallest)).alias("rank"), name.alias("id"), F.xxhash64(text_column).alias("text"))
    )


def without(documents: DataFrame, ids: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Documents whose id is not among ``ids`` (one column, named alike); null ids stay."""
    return documents.join(sized_broadcast(settle(ids.where(F.col(id_column).isNotNull()).distinct())), id_column, "left_anti")


def one_of_each(documents: DataFrame, marks: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Documents that ``marks`` (id, kept) keeps; rows with the same id and text become one row."""
    by_id = settle(marks.groupBy(id_column).agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows")))
    left = without(documents, by_id.where("not kept").select(id_column), id_column)
    repeated = by_id.where(F.col("kept") & (F.col("rows") > 1)).select(id_column)
    if repeated.isEmpty():
        return left
    single = left.join(sized_broadcast(repeated), id_column, "left_semi").dropDuplicates([id_column, "text"])
    return without(left, repeated, id_column).unionByName(single)
