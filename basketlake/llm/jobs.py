"""One function per text job: ``(spark, folder) -> DataFrame`` over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.llm import (
    bpe,
    decontaminate,
    exact_dedup,
    filter_audit,
    html_text,
    language_id,
    ngram_lm,
    packing,
    quality,
    simhash,
    source_audit,
    url_filter,
)
from basketlake.llm.text import fold, read_table
from basketlake.session import job

TOKENIZER = "word_bpe_49k.json"

#: Sites and sections that the crawl policy names; each holds for all subdomains.
SITE_RULES = [
    url_filter.Rule("||org/", "allow", 1),
    url_filter.Rule("||example.org/es/", "block", 1),
    url_filter.Rule("||example.org/en/1", "block", 1),
    url_filter.Rule("||com/fr/", "allow", 1),
    url_filter.Rule("||com/de/", "block", 1),
]


@job
def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under an n-gram model; a fifth is held out of training."""
    documents = read_table(spark, folder, "documents").withColumn("held_out", fold(F.col("doc_id"), 5) == 1)
    model = ngram_lm.train(documents.where("not held_out"))
    return ngram_lm.score(documents, model).select(
        "doc_id",
        (fold(F.col("doc_id"), 5) == 1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


@job
def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    groups = exact_dedup.duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


@job
def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, tokenised and packed into sequences; the tokenizer is read from $TOKENIZER_DIR."""
    cut = packing.pieces(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return packing.pack(cut)


@job
def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = html_text.extract(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


@job
def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document; the labels of a quarter are held out of training."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = quality.train(documents, read_table(spark, folder, "labels").where(~held_out))
    return quality.assess(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


@job
def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its SimHash fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


@job
def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the crawl policy allows each page; ``rule`` is the policy's rule, if one applies."""
    rules = [*SITE_RULES, *url_filter.COMMON_RULES]
    named = [r.pattern for r in SITE_RULES]
    return url_filter.judge(read_table(spark, folder, "pages"), rules).select(
        "page_id", "host", "path", F.when(F.col("pattern").isin(named), F.expr("substr(pattern, 3)")).alias("rule"), "verdict"
    )


@job
def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how much of it repeats benchmark items word for word, and which items."""
    found = decontaminate.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


@job
def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter is held out of training."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = language_id.train(documents.where(~held_out))
    return language_id.identify(documents.drop("lang"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


@job
def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to; see $TOKENIZER_DIR."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    encoded = bpe.encode(read_table(spark, folder, "documents").select("doc_id", "text"), file).drop("text")
    return bpe.decode(encoded, file).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


@job
def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five corpus filters removes from each source, in every order of the filters."""
    marks = read_table(spark, folder, "labels").groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic")
    )
    judged = filter_audit.judge(read_table(spark, folder, "documents"))
    return filter_audit.interactions(judged.join(marks, "doc_id", "left"))


@job
def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and which terms mark each source."""
    return source_audit.divergence(read_table(spark, folder, "documents"))
