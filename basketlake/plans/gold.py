"""Gold: the four marts derived from one sales fact.

``build_gold`` returns lazy frames. ``publish_gold`` checks all four against
their contracts, then stages them in dependency order (pairs, then the
recommendations read back from the staged pairs, then the profiles read back
from the staged recommendations), and only then makes all four current. Each
mart is computed once, and a lost executor recomputes from a written
snapshot rather than from the whole lineage.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame

from basketlake import schemas
from basketlake.lake import snapshots, storage
from basketlake.operators import affinity, marts, recommend
from basketlake.operators.affinity import RuleThresholds
from basketlake.operators.contracts import validate_frames
from basketlake.operators.joins import DEFAULT_BROADCAST_BYTES, row_bytes

GOLD_DATASETS = ("sales_summary", "product_pairs", "cross_sell_recommendations", "customer_360")


@dataclass(frozen=True)
class GoldSettings:
    thresholds: RuleThresholds = field(default_factory=RuleThresholds)
    max_recommendations_per_customer: int = 10
    score_decimals: int | None = 9


def few_rules(rules: DataFrame) -> bool:
    """Whether the rules are small enough for every worker.

    A minimum support bounds their number at any size of the history: the supports of all pairs add up
    to the pairs of an average invoice. Without one there may be too many.
    """
    return rules.count() * row_bytes(rules) <= DEFAULT_BROADCAST_BYTES


def candidates_from_pairs(fact: DataFrame, pairs: DataFrame, settings: GoldSettings, stored: bool = True) -> DataFrame:
    """The recommendation candidates; ``stored`` pairs are cheap to read, so their rules are counted first."""
    rules, owned = affinity.association_rules(pairs, settings.thresholds), recommend.purchases(fact)
    if stored and few_rules(rules):
        return recommend.recommendation_candidates(storage.written_once(owned, "purchases"), rules, by_customer=True)
    return recommend.recommendation_candidates(owned, rules)


def recommendations_from_pairs(
    fact: DataFrame, pairs: DataFrame, settings: GoldSettings, generated_at: datetime, stored: bool = True
) -> DataFrame:
    candidates = candidates_from_pairs(fact, pairs, settings, stored)
    return recommend.recommendations(
        candidates, generated_at, settings.max_recommendations_per_customer, settings.score_decimals
    )


def build_gold(fact: DataFrame, settings: GoldSettings, generated_at: datetime) -> dict[str, DataFrame]:
    pairs = affinity.product_pairs(affinity.basket_items(fact))
    recs = recommendations_from_pairs(fact, pairs, settings, generated_at, stored=False)
    return {
        "sales_summary": marts.sales_summary(fact),
        "product_pairs": pairs,
        "cross_sell_recommendations": recs,
        "customer_360": marts.customer_360(fact, recs),
    }


def publish_gold(
    fact: DataFrame,
    lake: str,
    run_id: str,
    settings: GoldSettings,
    generated_at: datetime,
) -> dict[str, dict]:
    """Validate, stage and commit the four marts; returns what each publish wrote."""
    spark = fact.sparkSession
    validate_frames(build_gold(fact, settings, generated_at), "gold")
    staged: dict[str, dict] = {}

    def stage(name: str, frame: DataFrame) -> DataFrame:
        staged[name] = snapshots.stage(frame, lake, "gold", name, run_id)
        return spark.read.schema(schemas.layout("gold", name)).parquet(staged[name]["location"])

    pairs = stage("product_pairs", affinity.product_pairs(affinity.basket_items(fact)))
    recs = stage(
        "cross_sell_recommendations",
        recommendations_from_pairs(fact, pairs, settings, generated_at),
    )
    stage("customer_360", marts.customer_360(fact, recs))
    stage("sales_summary", marts.sales_summary(fact))
    for name in GOLD_DATASETS:
        snapshots.commit(spark, lake, "gold", name, staged[name])
    return {name: staged[name] for name in GOLD_DATASETS}
