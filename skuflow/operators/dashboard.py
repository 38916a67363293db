"""Dashboard queries over unified products and enriched transactions.

Charts aggregate first (hash aggregates with partial aggregation), then sort the small
result. Ranks are numbered without a single-partition window: the sorted result is range
partitioned and checkpointed to the shared checkpoint folder (so the input is computed
once and the row ids are fixed even if an executor is lost), each partition is counted,
and the running offsets come from a table with one row per partition (bounded by the
partition count), broadcast back.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skuflow.functions import exact, money_total, safe_divide
from skuflow.functions.numbers import beyond_exact, exact_product, exact_total, rounded_total

DEFAULT_TOP_N = 10


def with_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number rows 1..n in `order` (a total order) and return them in that order."""
    sorted_df = df.orderBy(*order)
    tagged = sorted_df.withColumns({
        "_part": F.spark_partition_id(),
        "_mono": F.monotonically_increasing_id(),
    }).withColumn("_idx", F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33))
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = tagged.join(F.broadcast(offsets), "_part")
    rank = (F.col("_offset") + F.col("_idx") + 1).cast("int").alias(name)
    return ranked.select(rank, *df.columns).orderBy(name)


def revenue_by_category(products: DataFrame) -> DataFrame:
    """Net revenue per category (null category is one group), highest first, ranked."""
    per_category = products.groupBy("category").agg(
        money_total("total_net_revenue", zero_when_empty=False).alias("net_revenue")
    )
    order = [F.col("net_revenue").desc_nulls_last(), F.col("category").asc_nulls_last()]
    return with_rank(per_category, order).select("rank", "category", "net_revenue")


def top_products(products: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The `n` product names with the highest net revenue; products sharing a name merge."""
    per_name = (
        products.where(F.col("total_net_revenue").isNotNull())
        .groupBy("product_name")
        .agg(money_total("total_net_revenue").alias("net_revenue"))
    )
    order = [F.col("net_revenue").desc(), F.col("product_name").asc_nulls_last()]
    top = per_name.orderBy(*order).limit(n)
    # At most n rows reach this window.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "product_name", "net_revenue").orderBy("rank")


def plain_mean(c: str) -> Column:
    """Mean of non-null values from an exact sum; null when there are none."""
    return F.try_divide(money_total(c, places=None), F.when(F.count(c) > 0, F.count(c)))


def margin_by_subcategory(products: DataFrame) -> DataFrame:
    """Unweighted mean gross margin % per subcategory (not rounded)."""
    return products.groupBy("subcategory").agg(plain_mean("gross_margin_pct").alias("avg_gross_margin_pct"))


def _sums(name: str, value: Column) -> list[Column]:
    """Mergeable sums of a value: the exact one, and that of values too large for it."""
    return [F.sum(exact(value)).alias(f"{name}_sum"), F.sum(beyond_exact(value)).alias(f"{name}_beyond")]


def label_partials(sales: DataFrame, label: str) -> DataFrame:
    """Clean sales summed per `label` and product, before the catalog is joined.

    So that join sees one row per label and product, however many sales a product has.
    """
    costable = F.col("net_revenue").isNotNull() & F.col("units_sold").isNotNull()
    return sales.groupBy(label, "product_code").agg(
        *_sums("net", F.col("net_revenue")),
        *_sums("costable", F.when(costable, F.col("net_revenue"))),
        *_sums("units", F.when(costable, F.col("units_sold"))),
    )


def revenue_by_label(sales: DataFrame, catalog: DataFrame, label: str) -> DataFrame:
    """Net revenue of all clean sales per `label`, attached to the catalog but orphans included."""
    known = label_partials(sales, label).join(catalog.select("product_code"), "product_code", "left")
    return known.groupBy(label).agg(
        rounded_total(exact_total(F.sum("net_sum")), F.sum("net_beyond")).alias("net_revenue")
    )


def monthly_category_margin(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Net revenue, cost and gross margin of all clean sales per sale month and product category.

    Margins count only sales whose revenue, units and unit cost are known (costed_revenue), so
    sales of unknown cost never look like pure margin.
    """
    costs = catalog.select("product_code", "category", "unit_cost")
    joined = label_partials(sales, "sale_year_month").join(costs, "product_code", "left")
    units = F.coalesce(F.col("units_sum").cast("double"), F.lit(0.0)) + F.coalesce("units_beyond", F.lit(0.0))
    exact_cost = F.when(F.col("units_beyond").isNull(), exact_product("unit_cost", "units_sum"))
    costed = F.col("unit_cost").isNotNull()
    has_units = F.col("units_sum").isNotNull() | F.col("units_beyond").isNotNull()
    sums = joined.groupBy("sale_year_month", "category").agg(
        exact_total(F.sum("net_sum")).alias("net"), F.sum("net_beyond").alias("net_beyond"),
        exact_total(F.sum(F.when(costed, F.col("costable_sum")))).alias("revenue"),
        F.sum(F.when(costed, F.col("costable_beyond"))).alias("revenue_beyond"),
        exact_total(F.sum(exact_cost)).alias("cost"),
        F.sum(F.when(exact_cost.isNull() & costed & has_units, F.col("unit_cost") * units)).alias("cost_beyond"),
    )
    either = F.coalesce("revenue_beyond", "cost_beyond").isNotNull()
    margin_beyond = F.coalesce("revenue_beyond", F.lit(0.0)) - F.coalesce("cost_beyond", F.lit(0.0))
    margins = sums.select(
        "sale_year_month", "category",
        rounded_total(F.col("net"), F.col("net_beyond")).alias("net_revenue"),
        rounded_total(F.col("revenue"), F.col("revenue_beyond")).alias("costed_revenue"),
        rounded_total(F.col("cost"), F.col("cost_beyond")).alias("cost_usd"),
        rounded_total(F.col("revenue") - F.col("cost"), F.when(either, margin_beyond)).alias("gross_margin_usd"),
    )
    share = safe_divide(F.col("gross_margin_usd"), F.col("costed_revenue")) * 100
    return margins.withColumn("gross_margin_pct", share)


def sales_rep_performance(sales: DataFrame) -> DataFrame:
    """Sales representatives ranked by net revenue, with their transactions and mean discount.

    Names count as they are typed; sales without a name are one group.
    """
    per_rep = sales.groupBy("sales_rep").agg(
        money_total("net_revenue").alias("net_revenue"), F.count("transaction_id").alias("transactions"),
        plain_mean("discount_pct").alias("avg_discount_pct"),
    )
    return with_rank(per_rep, [F.desc("net_revenue"), F.asc_nulls_last("sales_rep")])


def monthly_revenue(transactions: DataFrame) -> DataFrame:
    """Net revenue of all clean transactions per sale month, orphans included, by month."""
    return (
        transactions.groupBy("sale_year_month")
        .agg(money_total("net_revenue").alias("net_revenue"))
        .orderBy(F.col("sale_year_month").asc_nulls_last())
    )


def revenue_by_region(transactions: DataFrame) -> DataFrame:
    """Net revenue of all clean transactions per region text, highest first."""
    return (
        transactions.groupBy("region")
        .agg(money_total("net_revenue").alias("net_revenue"))
        .orderBy(F.col("net_revenue").desc(), F.col("region").asc_nulls_last())
    )


def inventory_health(products: DataFrame) -> DataFrame:
    """Stock, availability, alerts and turnover per product; stock-outs first."""
    return products.select(
        "product_code", "product_name", "category", "total_stock_on_hand",
        "total_available_stock", "any_below_reorder", "any_stock_out", "inventory_turnover",
    ).orderBy(F.col("any_stock_out").desc_nulls_last(), F.col("product_code").asc_nulls_last())


def _scorecards(products: DataFrame, product_count: Column) -> DataFrame:
    return products.agg(
        product_count.cast("bigint").alias("total_products"),
        money_total("total_net_revenue").alias("total_revenue"),
        plain_mean("gross_margin_pct").alias("avg_gross_margin_pct"),
        F.count_if(F.coalesce(F.col("any_below_reorder"), F.lit(False))).alias("products_below_reorder"),
    )


def kpi_scorecards(products: DataFrame) -> DataFrame:
    """Header KPIs: distinct products, total revenue, mean margin %, products below reorder."""
    return _scorecards(products, F.count_distinct("product_code"))


def kpi_scorecards_approx(products: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Scorecards with the distinct product count estimated by HyperLogLog++.

    A relative standard deviation of 1% keeps the estimate well inside 5% of the exact
    count, while the sketch stays a few kilobytes however many products there are.
    """
    return _scorecards(products, F.approx_count_distinct("product_code", relative_sd))


def dashboard_filters(
    products: DataFrame,
    categories: Iterable[str] | None = None,
    suppliers: Iterable[str] | None = None,
    is_active: bool | None = None,
) -> DataFrame:
    """Apply the optional category, supplier and active filters (combined with AND).

    An absent filter keeps every row; a null value never matches a selection.
    """
    cond = F.lit(True)
    if categories is not None:
        cond = cond & F.coalesce(F.col("category").isin(*list(categories)), F.lit(False))
    if suppliers is not None:
        cond = cond & F.coalesce(F.col("supplier").isin(*list(suppliers)), F.lit(False))
    if is_active is not None:
        cond = cond & F.coalesce(F.col("is_active") == F.lit(is_active), F.lit(False))
    return products.where(cond)
