"""Market-basket affinity: baskets, product counts, co-purchased pairs and rules.

With N the number of distinct invoices that have a sale line, c(x) the number
of those holding product x and t the number holding both a and b:

    support = t / N, confidence_a_to_b = t / c(a), confidence_b_to_a = t / c(b),
    lift = support / ((c(a) / N) * (c(b) / N)).

Only sale lines count; returns and zero-value lines are never netted.
Products compare as strings by code point, so '10' precedes '9'.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlake.functions.columns import is_sale, pair_label

INVOICE = "nu_factura"
PRODUCT = "cd_numero_material"


@dataclass(frozen=True)
class RuleThresholds:
    """Minimums a pair and a directed rule must reach; every bound is inclusive."""

    min_pair_invoices: int = 2
    min_support: float = 0.0001
    min_confidence: float = 0.01
    min_lift: float = 1.0


def sale_lines(fact: DataFrame) -> DataFrame:
    return fact.where(is_sale())


def basket_items(fact: DataFrame) -> DataFrame:
    """Distinct (invoice, product) of sale lines; a null product stays as one row.

    Rows are dealt out by the invoice, so counting invoices and their sizes takes no further shuffle.
    """
    return sale_lines(fact).select(INVOICE, PRODUCT).repartition(INVOICE).distinct()


def total_invoices(items: DataFrame):
    """N as a scalar-subquery column: distinct invoices with a sale line."""
    return items.agg(F.count_distinct(INVOICE)).scalar()


def product_invoice_counts(items: DataFrame) -> DataFrame:
    """product_id, product_invoices = c(x), total_invoices = N."""
    return (
        items.where(F.col(PRODUCT).isNotNull())
        .groupBy(F.col(PRODUCT).alias("product_id"))
        .agg(F.count(F.lit(1)).alias("product_invoices"))
        .withColumn("total_invoices", total_invoices(items).cast("bigint"))
    )


# Products of one invoice that a task pairs with the rest of it.
BASKET_BLOCK = 500


def basket_blocks(items: DataFrame) -> DataFrame:
    """Basket items with the number of blocks of their invoice and the block they belong to."""
    size = F.count("*").over(Window.partitionBy(INVOICE))
    known = items.where(F.col(PRODUCT).isNotNull())
    sized = known.select(INVOICE, PRODUCT, F.ceil(size / BASKET_BLOCK).cast("int").alias("_blocks"))
    return sized.withColumn("_block", F.pmod(F.xxhash64(PRODUCT), F.col("_blocks")).cast("int"))


def baskets(items: DataFrame) -> DataFrame:
    """Each invoice with its known products in order, as the array ``_products``.

    Takes no further shuffle when the items are dealt out by the invoice, as :func:`basket_items` does.
    """
    return items.groupBy(INVOICE).agg(F.array_sort(F.collect_list(PRODUCT)).alias("_products"))


def co_occurrences(items: DataFrame) -> DataFrame:
    """(product_a, product_b, invoices_together) for every pair sharing an invoice.

    Each product of a basket is paired with those after it, so every unordered pair is made once per
    invoice, where the invoice's items are; the count per pair is a two-stage aggregate. The pairs of
    an invoice grow with the square of its size. A large basket is therefore dealt out once for each
    block of its products, and each block meets the whole basket in a task of its own.
    """
    known = baskets(items).select(INVOICE, F.when(F.col(INVOICE).isNotNull(), F.col("_products")).alias("_products"))
    size = F.size("_products")
    small = known.where(size <= BASKET_BLOCK).select("_products", F.lit(0).alias("_start"))
    large = known.where(size > BASKET_BLOCK).select(
        INVOICE, "_products", F.explode(F.sequence(F.lit(0), size - 1, F.lit(BASKET_BLOCK))).alias("_start")
    )
    paired = small.unionByName(large.repartition(INVOICE, "_start").drop(INVOICE)).select(
        "_products", "_start", F.posexplode(F.slice("_products", F.col("_start") + 1, BASKET_BLOCK)).alias("_place", "product_a")
    )
    later = F.slice("_products", F.col("_start") + F.col("_place") + 2, size)
    return (
        paired.select("product_a", F.explode(later).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("invoices_together"))
    )


def product_pairs(items: DataFrame) -> DataFrame:
    """Every co-purchased unordered pair with count, support, both confidences and lift.

    No threshold applies here; thresholds belong to the rules. The pairs, the products' counts and the
    number of invoices all come from whole baskets, so that Spark shuffles the items once for the three.
    """
    found = baskets(items)
    # Asking for the products as well keeps this the same shuffle as the others'.
    n = found.agg(F.count(F.when(F.size("_products") >= 0, F.col(INVOICE)))).scalar().cast("double")
    counts = found.select(F.explode("_products").alias(PRODUCT)).groupBy(PRODUCT).agg(F.count(F.lit(1)).alias("_c"))
    count_a = counts.select(F.col(PRODUCT).alias("product_a"), F.col("_c").alias("_ca"))
    count_b = counts.select(F.col(PRODUCT).alias("product_b"), F.col("_c").alias("_cb"))
    together = F.col("invoices_together").cast("double")
    support = together / n
    return (
        co_occurrences(items)
        .join(count_a, "product_a")
        .join(count_b, "product_b")
        .select(
            "product_a",
            "product_b",
            F.col("invoices_together").cast("bigint").alias("invoices_together"),
            support.alias("support"),
            (together / F.col("_ca")).alias("confidence_a_to_b"),
            (together / F.col("_cb")).alias("confidence_b_to_a"),
            (support / ((F.col("_ca") / n) * (F.col("_cb") / n))).alias("lift"),
        )
    )


def association_rules(pairs: DataFrame, thresholds: RuleThresholds = RuleThresholds()) -> DataFrame:
    """Directed one-to-one rules from pairs that pass the minimums.

    Count, support and lift are tested on the pair; confidence per direction,
    so a pair may give one rule. Both directions come from one pass with
    ``inline`` over a two-element array.
    """
    eligible = pairs.where(
        (F.col("invoices_together") >= thresholds.min_pair_invoices)
        & (F.col("support") >= thresholds.min_support)
        & (F.col("lift") >= thresholds.min_lift)
    )

    def rule(supporting: str, recommended: str, confidence: str):
        return F.struct(
            F.col(supporting).alias("supporting_product_id"),
            F.col(recommended).alias("recommended_product_id"),
            F.col("invoices_together").alias("invoices_together"),
            F.col("support").alias("support"),
            F.col(confidence).alias("confidence"),
            F.col("lift").alias("lift"),
        )

    both = eligible.select(
        F.inline(
            F.array(
                rule("product_a", "product_b", "confidence_a_to_b"),
                rule("product_b", "product_a", "confidence_b_to_a"),
            )
        )
    )
    return both.where(F.col("confidence") >= thresholds.min_confidence)


def top_pairs_by_lift(pairs: DataFrame, n: int = 15, min_invoices: int = 2) -> DataFrame:
    """The ``n`` highest-lift pairs seen on at least ``min_invoices`` invoices.

    Order: lift desc, invoices_together desc, product_a, product_b. The limit
    is planned as a per-partition top-n followed by a merge of at most n rows
    per partition, so the final ranking window only ever sees n rows.
    """
    order = [
        F.col("lift").desc(),
        F.col("invoices_together").desc(),
        F.col("product_a").asc(),
        F.col("product_b").asc(),
    ]
    top = pairs.where(F.col("invoices_together") >= min_invoices).orderBy(*order).limit(n)
    ranked = top.withColumn("lift_rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.select(
        "lift_rank",
        pair_label("product_a", "product_b").alias("pair"),
        "product_a",
        "product_b",
        "invoices_together",
        "lift",
    )


def bundle_rules(items: DataFrame, thresholds: RuleThresholds = RuleThresholds()) -> DataFrame:
    """Rules that complete a pair of products bought together with a third one.

    Three products can only reach the minimums if each two of them do, so baskets are first cut down
    to the pairs that do, and only these are joined to a third product. The minimums are tested on
    whole numbers, so a value equal to its minimum passes.
    """
    n = total_invoices(items).cast("decimal(18,0)")
    exact = lambda value: F.lit(str(value)).cast("decimal(18,9)")
    enough = lambda count: (F.col(count) >= thresholds.min_pair_invoices) & (
        F.col(count).cast("decimal(18,0)") >= exact(thresholds.min_support) * n
    )
    pairs = co_occurrences(items).where(enough("invoices_together"))
    dealt = basket_blocks(items)
    left = dealt.select(INVOICE, F.col(PRODUCT).alias("product_a"), "_block")
    right = dealt.select(INVOICE, F.col(PRODUCT).alias("product_b"), F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_block"))
    frequent = (
        left.join(right, [INVOICE, "_block"])
        .where("product_a < product_b")
        .join(pairs.select("product_a", "product_b"), ["product_a", "product_b"])
    ).select(INVOICE, "product_a", "product_b")
    # a < b and b < c: the two pairs that share b on one invoice, then a and c must be frequent too.
    triples = (
        frequent.join(frequent.select(INVOICE, F.col("product_a").alias("product_b"), F.col("product_b").alias("product_c")), [INVOICE, "product_b"])
        .groupBy("product_a", "product_b", "product_c")
        .agg(F.count("*").alias("invoices_together"))
        .where(enough("invoices_together"))
    )
    rule = lambda a, b, c: F.struct(F.col(a).alias("bought_a"), F.col(b).alias("bought_b"), F.col(c).alias("recommended_product_id"))
    a, b, c = "product_a", "product_b", "product_c"
    rules = triples.select("invoices_together", F.explode(F.array(rule(a, b, c), rule(a, c, b), rule(b, c, a))).alias("r")).select(
        "r.*", "invoices_together"
    )
    bought = pairs.select(F.col("product_a").alias("bought_a"), F.col("product_b").alias("bought_b"), F.col("invoices_together").alias("_pair"))
    alone = items.where(F.col(PRODUCT).isNotNull()).groupBy(F.col(PRODUCT).alias("recommended_product_id")).agg(F.count("*").alias("_alone"))
    together = F.col("invoices_together")
    whole = lambda name: F.col(name).cast("decimal(18,0)")
    return (
        rules.join(bought, ["bought_a", "bought_b"])
        .join(alone, "recommended_product_id")
        .where(whole("invoices_together") >= exact(thresholds.min_confidence) * whole("_pair"))
        .withColumn("_n", n)
        .where(whole("invoices_together") * F.col("_n") >= exact(thresholds.min_lift) * whole("_pair") * whole("_alone"))
        .select(
            "bought_a", "bought_b", "recommended_product_id", "invoices_together",
            (together / F.col("_n").cast("double")).alias("support"),
            (together / F.col("_pair")).alias("confidence"),
            ((together / F.col("_pair")) / (F.col("_alone") / F.col("_n").cast("double"))).alias("lift"),
        )
    )
