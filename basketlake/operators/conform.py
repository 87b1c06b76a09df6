"""Silver conformance: typing, classification and the star-schema joins.

These operators turn the current sales lines and the master tables into the
Silver product dimension and the sales fact. Text values are copied exactly;
no trimming, case folding or Unicode normalisation happens here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake import schemas
from basketlake.functions.columns import MEASURES, midnight, movement_type, nan_to_null
from basketlake.operators.calendar import holiday_names_by_date
from basketlake.operators.joins import DEFAULT_BROADCAST_BYTES, broadcast_if_small, left_lookup
from basketlake.operators.quality import require_unique

CLIENT_ATTRIBUTES = ("nm_nombre_1", "nm_cliente_2", "ds_ciudad", "cd_region", "cd_pais")
RECIPIENT_ATTRIBUTES = CLIENT_ATTRIBUTES
PRODUCT_ATTRIBUTES = (
    "ds_texto_breve_material",
    "cd_tipo_material",
    "cd_grupo_mercancias",
    "nm_marca",
    "cd_jerarquia_nivel_1",
    "ds_jerarquia_nivel_1",
    "cd_jerarquia_nivel_2",
    "ds_jerarquia_nivel_2",
    "cd_jerarquia_nivel_3",
    "ds_jerarquia_nivel_3",
)


def normalize_sales_types(lines: DataFrame) -> DataFrame:
    """Silver types: business date at midnight, change time parsed, NaN measures as null.

    Casts are ANSI, so unreadable input fails the job instead of turning null.
    """
    typed = {
        "fc_movimiento": midnight("fc_movimiento"),
        "ts_movimiento": F.col("ts_movimiento").cast("timestamp_ntz"),
    }
    for measure in MEASURES:
        typed[measure] = nan_to_null(F.col(measure).cast("double"))
    return lines.withColumns({k: v for k, v in typed.items() if k in lines.columns})


def classify_movements(lines: DataFrame) -> DataFrame:
    """Add ``movement_type``: return, zero_value or sale (negative beats zero)."""
    return lines.withColumn("movement_type", movement_type(*MEASURES))


def dim_product(
    products: DataFrame,
    hierarchy: DataFrame,
    key: str = "cd_numero_material",
    check_keys: bool = True,
) -> DataFrame:
    """Inner one-to-one join of products and their hierarchy rows.

    Both sides must be unique on the key (checked unless the caller already
    ran the source quality gate, failing otherwise). Non-key names present on
    both sides get ``_product`` / ``_hierarchy``.
    """
    if check_keys:
        require_unique(products, [key], "productos")
        require_unique(hierarchy, [key], "jerarquia")
    shared = (set(products.columns) & set(hierarchy.columns)) - {key}
    left = products.select(
        *[F.col(c).alias(f"{c}_product" if c in shared else c) for c in products.columns]
    )
    right = hierarchy.select(
        *[F.col(c).alias(f"{c}_hierarchy" if c in shared else c) for c in hierarchy.columns]
    )
    return left.join(right, on=key, how="inner")


def _prefixed(table: DataFrame, key: str, fact_key: str, prefix: str, attributes) -> DataFrame:
    """Key (renamed to the fact's column) plus whichever attributes exist, prefixed."""
    present = [a for a in attributes if a in table.columns]
    return table.select(
        F.col(key).alias(fact_key), *[F.col(a).alias(prefix + a) for a in present]
    )


def calendar_flags(lines: DataFrame, holidays: DataFrame, date_column: str = "fc_movimiento") -> DataFrame:
    """Add is_weekend, is_holiday and holiday_name for each line's business date.

    Equivalent to a lookup in the calendar (which spans every line date): the
    weekend flag is computed from the date and the holiday names, one row per
    holiday date, are broadcast after a size check. A null date gives nulls.
    """
    names = broadcast_if_small(
        holiday_names_by_date(holidays).select(
            F.col("date").alias("_holiday_date"), F.col("holiday_name")
        )
    )
    day = F.col(date_column).cast("date")
    joined = lines.join(names, day == F.col("_holiday_date"), "left")
    return joined.withColumns(
        {
            "is_weekend": F.weekday(day) >= 5,
            "is_holiday": F.when(day.isNull(), F.lit(None).cast("boolean")).otherwise(
                F.col("holiday_name").isNotNull()
            ),
        }
    ).drop("_holiday_date")


def fact_sales(
    lines: DataFrame,
    clients: DataFrame,
    recipients: DataFrame,
    products: DataFrame,
    holidays: DataFrame,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    dimension_rows: dict[str, int] | None = None,
) -> DataFrame:
    """The sales fact: typed and classified lines with dimension attributes.

    ``lines`` are the current (deduplicated) lines; ``products`` is the
    product dimension. Dimension lookups are left joins on exact keys; each
    dimension is broadcast only when its row count is under the bound
    (``dimension_rows`` may pass known counts), else shuffle-joined.
    """
    counts = dimension_rows or {}
    typed = classify_movements(normalize_sales_types(lines))
    with_client = left_lookup(
        typed,
        _prefixed(clients, "cd_numero_cliente", "cd_solicitante", "client_", CLIENT_ATTRIBUTES),
        "cd_solicitante",
        max_broadcast_bytes,
        counts.get("clients"),
    )
    with_recipient = left_lookup(
        with_client,
        _prefixed(
            recipients,
            "cd_destinatario_mercancia",
            "cd_destinatario_mercancia",
            "recipient_",
            RECIPIENT_ATTRIBUTES,
        ),
        "cd_destinatario_mercancia",
        max_broadcast_bytes,
        counts.get("recipients"),
    )
    with_product = left_lookup(
        with_recipient,
        _prefixed(
            products, "cd_numero_material", "cd_numero_material", "product_", PRODUCT_ATTRIBUTES
        ),
        "cd_numero_material",
        max_broadcast_bytes,
        counts.get("products"),
    )
    flagged = calendar_flags(with_product, holidays)
    ordered = [c for c in schemas.columns(schemas.FACT_SALES_DDL) if c in flagged.columns]
    return flagged.select(*ordered)


def sale_lines_with_category(lines: DataFrame, products: DataFrame, **kwargs) -> DataFrame:
    """Typed, classified lines with the product's level-1 category (for summaries)."""
    return with_category(classify_movements(normalize_sales_types(lines)), products, **kwargs)


def with_category(typed: DataFrame, products: DataFrame, **kwargs) -> DataFrame:
    category = _prefixed(
        products, "cd_numero_material", "cd_numero_material", "product_",
        ("ds_jerarquia_nivel_1", "cd_grupo_mercancias"),
    )
    return left_lookup(typed, category, "cd_numero_material", **kwargs)
