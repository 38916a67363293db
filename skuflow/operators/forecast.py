"""How many units of each product will sell in the next four weeks.

Sales of a single product jump from one period to the next, while total sales move steadily. So
the total of the latest four weeks is shared out among the products, by their shares of all past
sales, in which recent weeks weigh more. This takes two sums per product, however many sales
there are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuflow.functions.numbers import money_total

PERIOD_DAYS = 28
#: Weight of a period relative to the one after it.
FADING = 0.85
#: The largest double; sums beyond it would be infinite.
_LARGEST = 1.7976931348623157e308


def forecast_units(sales: DataFrame, catalog: DataFrame, start: dt.date, fading: float = FADING) -> DataFrame:
    """Units each catalog product should sell in the period from `start`: product_code, forecast_units.

    Only sales before `start` are used. A product never sold before gets 0, and so does every
    product if nothing at all was sold in the latest period.
    """
    age = F.floor((F.datediff(F.lit(start), "sale_date") - 1) / PERIOD_DAYS)
    past = sales.where((F.col("sale_date") < F.lit(start)) & F.col("units_sold").isNotNull())
    sold = past.groupBy("product_code").agg(
        F.sum(F.col("units_sold") * F.pow(F.lit(fading), age)).alias("weighted"),
        F.sum(F.when(age == 0, F.col("units_sold"))).alias("latest"),
    )
    latest_per_weight = sold.select(F.try_divide(F.sum("latest"), F.sum("weighted"))).scalar()
    forecast = F.col("weighted") * latest_per_weight
    return catalog.select("product_code").join(sold, "product_code", "left").select(
        "product_code", F.when(forecast.isNotNull(), F.least(F.nanvl(forecast, F.lit(0.0)), F.lit(_LARGEST))).otherwise(0.0).alias("forecast_units")
    )


def units_sold_in(sales: DataFrame, start: dt.date) -> DataFrame:
    """Units sold per product in the period from `start`: product_code, actual_units."""
    days = F.datediff("sale_date", F.lit(start))
    return sales.where(days.between(0, PERIOD_DAYS - 1)).groupBy("product_code").agg(
        money_total("units_sold", None).alias("actual_units")
    )


def tested_forecast(sales: DataFrame, catalog: DataFrame, start: dt.date, tested: Sequence[dt.date]) -> DataFrame:
    """The forecast from `start`, and the same method applied to past periods whose sales are known.

    Returns product_code, period_start, forecast_units and actual_units (null for `start`).
    """
    result = forecast_units(sales, catalog, start).withColumn("actual_units", F.lit(None).cast("double"))
    result = result.withColumn("period_start", F.lit(start))
    for past in tested:
        checked = forecast_units(sales, catalog, past).join(units_sold_in(sales, past), "product_code", "left")
        result = result.unionByName(
            checked.withColumn("actual_units", F.coalesce("actual_units", F.lit(0.0))).withColumn("period_start", F.lit(past))
        )
    return result.select("product_code", "period_start", "forecast_units", "actual_units")
