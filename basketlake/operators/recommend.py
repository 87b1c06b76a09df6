"""Explainable cross-sell recommendations from association rules.

Each product a customer bought in a sale triggers the rules it supports; a
candidate is dropped when the customer already bought the recommended
product in a sale (a product only returned stays eligible). A candidate's
score is confidence * lift * ln(1 + invoices together); per customer and
recommended product the best-scoring rule explains it (ties to the smallest
supporting product), and each customer keeps the top K by score, then
product id. Scores are compared after rounding to ``score_decimals``.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlake.functions.columns import is_sale, recommendation_score

CUSTOMER = "cd_solicitante"
PRODUCT = "cd_numero_material"


def purchases(fact: DataFrame) -> DataFrame:
    """Distinct (customer_id, product_id) of sale lines, both non-null."""
    return (
        fact.where(is_sale() & F.col(CUSTOMER).isNotNull() & F.col(PRODUCT).isNotNull())
        .select(F.col(CUSTOMER).alias("customer_id"), F.col(PRODUCT).alias("product_id"))
        .distinct()
    )


#: Candidates that one block of a product's buyers and rules makes, and the most rules of a block.
BLOCK_CANDIDATES = 1_000_000
BLOCK_RULES = 1_000


def recommendation_candidates(owned: DataFrame, rules: DataFrame, by_customer: bool = False) -> DataFrame:
    """Each purchase joined to the rules it triggers, minus products already owned.

    The owned products are removed with a left anti join on (customer, product),
    so the result comes out hash partitioned by (customer_id,
    recommended_product_id). With ``by_customer`` the rules are broadcast instead, for a caller who
    knows that they fit every worker and that ``owned`` is cheap to read twice.
    """
    if by_customer:
        return _candidates_by_customer(owned, rules)
    return without_owned(triggered_rules(owned, rules), owned)


#: Triggered rules that one task makes of its customers' purchases.
TASK_CANDIDATES = 500_000


def _candidates_by_customer(owned: DataFrame, rules: DataFrame) -> DataFrame:
    """The candidates made where their customer's purchases are, so that only purchases are shuffled.

    Every purchase gives a row for each rule it triggers and one for its own product, which marks that
    product as owned. A customer triggers each rule once, so nobody has more rows than there are rules
    and purchases. The number of tasks follows the rows to be made, which the size of the purchases does not tell.
    """
    numbers = ("invoices_together", "support", "confidence", "lift")
    rule = F.struct("recommended_product_id", *numbers, F.lit(False).alias("_owned"))
    met = rules.groupBy(F.col("supporting_product_id").alias("product_id")).agg(F.collect_list(rule).alias("_rules"))
    purchases_met = lambda frame: frame.join(F.broadcast(met), "product_id", "left")
    made = purchases_met(owned).agg(F.sum(F.coalesce(F.size("_rules"), F.lit(0)) + 1)).first()[0] or 0
    own = F.struct(
        F.col("product_id").alias("recommended_product_id"),
        *[F.lit(None).cast(rules.schema[name].dataType).alias(name) for name in numbers],
        F.lit(True).alias("_owned"),
    )
    rows = purchases_met(owned.repartition(made // TASK_CANDIDATES + 1, "customer_id")).select(
        "customer_id",
        F.col("product_id").alias("supporting_product_id"),
        F.inline(F.when(F.col("_rules").isNull(), F.array(own)).otherwise(F.concat(F.array(own), "_rules"))),
    )
    bought = F.max("_owned").over(Window.partitionBy("customer_id", "recommended_product_id"))
    return rows.withColumn("_bought", bought).where("not _bought").select(
        "customer_id", "supporting_product_id", "recommended_product_id", *numbers
    )


def triggered_rules(owned: DataFrame, rules: DataFrame) -> DataFrame:
    """Rules with every customer who bought their supporting product.

    All buyers of a product meet all its rules, so a popular product makes far more rows than splitting
    its input by bytes can see. Its buyers and its rules are dealt to blocks, sized from their numbers,
    and each pair of blocks meets in a task of its own; most products are a single block. The products
    with more are broadcast: each makes over a million candidates, so they are few beside the result.
    """
    buyers = owned.groupBy("product_id").agg(F.count("*").alias("_buyers"))
    sizes = rules.groupBy(F.col("supporting_product_id").alias("product_id")).agg(F.count("*").alias("_rules")).join(buyers, "product_id")
    crowded = sizes.where(F.col("_buyers") * F.col("_rules") > BLOCK_CANDIDATES).select(
        "product_id",
        F.ceil(F.col("_rules") / BLOCK_RULES).alias("_rule_blocks"),
        F.ceil(F.col("_buyers") * F.least("_rules", F.lit(BLOCK_RULES)) / BLOCK_CANDIDATES).alias("_buyer_blocks"),
    ).withColumnRenamed("product_id", "_crowded")

    def dealt(frame: DataFrame, product: str, other: str, own_blocks: str, own: str, other_blocks: str, met: str) -> DataFrame:
        """Each row in one block of its own side, once for each block of the other side."""
        blocks = frame.join(F.broadcast(crowded), F.col(product) == F.col("_crowded"), "left").fillna(1, [own_blocks, other_blocks])
        return blocks.withColumns(
            {own: F.pmod(F.xxhash64(other), own_blocks), met: F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_blocks) - 1))}
        ).drop("_crowded", own_blocks, other_blocks)

    left = dealt(owned, "product_id", "customer_id", "_buyer_blocks", "_buyer_block", "_rule_blocks", "_rule_block")
    right = dealt(rules, "supporting_product_id", "recommended_product_id", "_rule_blocks", "_rule_block", "_buyer_blocks", "_buyer_block")
    return left.withColumnRenamed("product_id", "supporting_product_id").join(
        right, ["supporting_product_id", "_buyer_block", "_rule_block"]
    )


def without_owned(triggered: DataFrame, owned: DataFrame) -> DataFrame:
    owned_again = owned.select(
        F.col("customer_id").alias("_owner"), F.col("product_id").alias("_owned_product")
    )
    return triggered.join(
        owned_again,
        (triggered["customer_id"] == owned_again["_owner"])
        & (triggered["recommended_product_id"] == owned_again["_owned_product"]),
        "left_anti",
    ).select(
        "customer_id",
        "supporting_product_id",
        "recommended_product_id",
        "invoices_together",
        "support",
        "confidence",
        "lift",
    )


def top_recommendations(
    owned: DataFrame, rules: DataFrame, generated_at: datetime, top_k: int = 10, score_decimals: int | None = 9
) -> DataFrame:
    """Recommendations straight from purchases and rules, without all candidates.

    A product can only be recommended through a rule that stands at most at place ``top_k`` plus the
    number of products the customer owns among the rules of its supporting product: of the rules
    before it at most that many are lost to owned products, and the rest give ``top_k`` products that
    rank higher. Rules beyond the largest such place are dropped before the join, and each purchase
    then takes only its own share, so a popular product does not carry all its rules to all buyers.
    """
    score = recommendation_score("confidence", "lift", "invoices_together")
    rank_score = F.round(score, score_decimals) if score_decimals is not None else score
    place = Window.partitionBy("supporting_product_id").orderBy(rank_score.desc(), F.col("recommended_product_id"))
    sizes = owned.groupBy("customer_id").agg((F.count("*") + top_k).alias("_reach"))
    reach = F.coalesce(sizes.agg(F.max("_reach")).scalar(), F.lit(0))
    placed = rules.withColumn("_place", F.row_number().over(place)).where(F.col("_place") <= reach)
    triggered = owned.join(sizes, "customer_id").join(
        placed, (F.col("product_id") == F.col("supporting_product_id")) & (F.col("_place") <= F.col("_reach"))
    )
    left = without_owned(triggered.drop("product_id", "_place", "_reach"), owned)
    return recommendations(left, generated_at, top_k, score_decimals)


def recommendations(
    candidates: DataFrame,
    generated_at: datetime,
    top_k: int = 10,
    score_decimals: int | None = 9,
) -> DataFrame:
    """Top ``top_k`` recommendations per customer with the rule that explains each.

    The best rule per (customer, product) is a window over the partitioning
    the candidates already have; the per-customer top-k window is planned with
    a partial group limit before its shuffle, so a customer with very many
    candidates sends at most k rows per task.
    """
    scored = candidates.withColumn(
        "score", recommendation_score("confidence", "lift", "invoices_together")
    )
    rank_score = F.round("score", score_decimals) if score_decimals is not None else F.col("score")
    scored = scored.withColumn("_rank_score", rank_score)
    best_rule = Window.partitionBy("customer_id", "recommended_product_id").orderBy(
        F.col("_rank_score").desc(), F.col("supporting_product_id").asc()
    )
    best = scored.withColumn("_rule_rank", F.row_number().over(best_rule)).where(
        F.col("_rule_rank") == 1
    )
    per_customer = Window.partitionBy("customer_id").orderBy(
        F.col("_rank_score").desc(), F.col("recommended_product_id").asc()
    )
    ranked = best.withColumn("recommendation_rank", F.row_number().over(per_customer)).where(
        F.col("recommendation_rank") <= top_k
    )
    return ranked.select(
        "customer_id",
        "recommended_product_id",
        F.col("recommendation_rank").cast("bigint").alias("recommendation_rank"),
        "score",
        "supporting_product_id",
        "support",
        "confidence",
        "lift",
        F.lit(generated_at).cast("timestamp").alias("generated_at"),
    )


def recommendation_histogram(recs: DataFrame) -> DataFrame:
    """Number of customers at each recommendation count (customers with none left out)."""
    per_customer = recs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("recommended_products"))
    return per_customer.groupBy("recommended_products").agg(
        F.count(F.lit(1)).alias("customers")
    )


def recommendation_coverage(recs: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row: customers with a recommendation, profiled customers and their ratio."""
    with_recs = recs.agg(F.count_distinct("customer_id")).scalar()
    return profiles.agg(F.count(F.lit(1)).alias("profiled_customers")).select(
        with_recs.cast("bigint").alias("customers_with_recommendations"),
        "profiled_customers",
        F.when(
            F.col("profiled_customers") > 0,
            with_recs.cast("double") / F.col("profiled_customers"),
        ).alias("share"),
    )


def backtest(lines: DataFrame, cut: datetime, recommend_from) -> DataFrame:
    """How often customers went on to buy what each rank would have suggested at a past date.

    ``recommend_from(lines)`` makes the recommendations from the sale lines before ``cut``; customers
    with a sale from then on are judged, and a product counts once however often it was bought.
    """
    date = F.lit(cut).cast("timestamp_ntz")
    later = lines.where(is_sale() & (F.col("fc_movimiento") >= date))
    judged = later.select(F.col(CUSTOMER).alias("customer_id")).distinct()
    bought = purchases(later).select("customer_id", F.col("product_id").alias("recommended_product_id"), F.lit(1).alias("_hit"))
    made = recommend_from(lines.where(F.col("fc_movimiento") < date)).join(judged, "customer_id", "left_semi")
    return (
        made.join(bought, ["customer_id", "recommended_product_id"], "left")
        .groupBy("recommendation_rank")
        .agg(F.count("*").alias("customers"), F.count("_hit").alias("hits"))
        .withColumn("hit_rate", F.col("hits") / F.col("customers"))
    )


def changes(earlier: DataFrame, later: DataFrame, bought: DataFrame) -> DataFrame:
    """What changed in each customer's recommendations between two published versions.

    A product is ``new``, ``moved`` to another rank, ``bought`` meanwhile (``bought`` has all purchases by
    now) or ``dropped``. An equal rank is no change.
    """
    key = ["customer_id", "recommended_product_id"]
    ranks = lambda recs, name: recs.select(*key, F.col("recommendation_rank").alias(name))
    owned = bought.select("customer_id", F.col("product_id").alias("recommended_product_id"), F.lit(True).alias("_owned")).distinct()
    change = (
        F.when(F.col("old_rank").isNull(), "new")
        .when(F.col("new_rank").isNotNull(), "moved")
        .when(F.col("_owned"), "bought")
        .otherwise("dropped")
    )
    both = ranks(earlier, "old_rank").join(ranks(later, "new_rank"), key, "full_outer")
    differs = ~F.col("old_rank").eqNullSafe(F.col("new_rank"))
    return both.where(differs).join(owned, key, "left").select(*key, change.alias("change"), "old_rank", "new_rank")


def reorder_due(lines: DataFrame, today: date) -> DataFrame:
    """Products that customers buy repeatedly, the days that usually pass, and when the next order is due.

    Sales on one date are one purchase day. The usual gap is the median of the days between purchase days;
    the due date rounds it up. ``days_overdue`` is negative for orders due after ``today``.
    """
    days = purchases_with_dates(lines)
    previous = F.lag("day").over(Window.partitionBy("customer_id", "product_id").orderBy("day"))
    due = F.date_add("last_purchase", F.ceil("usual_gap").cast("int"))
    return (
        days.withColumn("gap", F.date_diff("day", previous))
        .groupBy("customer_id", "product_id")
        .agg(F.count("*").alias("purchase_days"), F.max("day").alias("last_purchase"), F.median("gap").alias("usual_gap"))
        .where("purchase_days >= 2")
        .withColumn("due_date", due)
        .withColumn("days_overdue", F.date_diff(F.lit(today), "due_date").cast("bigint"))
    )


def purchases_with_dates(lines: DataFrame) -> DataFrame:
    """Distinct customer_id, product_id and day of sale lines that have all three."""
    found = lines.where(is_sale()).select(
        F.col(CUSTOMER).alias("customer_id"), F.col(PRODUCT).alias("product_id"), F.to_date("fc_movimiento").alias("day")
    )
    return found.dropna().distinct()
