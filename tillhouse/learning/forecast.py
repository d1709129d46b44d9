"""Two-week demand forecast per product.

Product-level sales are too noisy to forecast from the last two weeks alone. Instead, the shop's recent
sales level is allocated top-down by each product's exponentially smoothed share of past sales. The
smoothing half-life is selected by backtesting on the last two weeks of the training data.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.clock import AS_OF
from tillhouse.functions.decimals import zero_if_null
from tillhouse.models.warehouse import Warehouse
from tillhouse.session import checkpoint

HORIZON_DAYS = 14
LEVEL_DAYS = 28
HALF_LIVES = (7, 14, 28, 56, 112, 224)

# Days between the forecast origin and the cut-off, for the backtest ("rehearsal") and the final forecast.
_ORIGIN_OFFSETS = {"rehearsal": HORIZON_DAYS, "final": 0}


def _aggregate_sales_history(sales_df: DataFrame, cut_off: date) -> DataFrame:
    """Compute unit totals and per-origin weighted sums for each product with sales before the cut-off."""
    age_days = F.date_diff(F.lit(cut_off), "order_date")
    quantity = F.col("quantity")

    def sum_units(condition: Column, weight: Column | int = 1) -> Column:
        return zero_if_null(F.sum(F.when(condition, quantity * weight)))

    aggs = {
        "train_units": sum_units(age_days > 0),
        "recent_units": sum_units(age_days.between(1, HORIZON_DAYS)),
        "actual_units": sum_units(age_days.between(1 - HORIZON_DAYS, 0)),
        "oldest": F.max(age_days),
    }
    for origin, offset in _ORIGIN_OFFSETS.items():
        aggs[f"{origin}_level"] = sum_units(
            age_days.between(offset + 1, offset + LEVEL_DAYS)
        )
        for half_life in HALF_LIVES:
            aggs[f"{origin}_{half_life}"] = sum_units(
                age_days > offset, F.pow(0.5, (age_days - offset) / half_life)
            )
    return (
        sales_df.groupBy("product_id")
        .agg(*(expr.alias(name) for name, expr in aggs.items()))
        .filter("oldest > 0")
    )


def forecast_demand(sales_df: DataFrame, cut_off: date) -> DataFrame:
    """Forecast each product's units for the two weeks starting at `cut_off`, using only earlier sales."""
    history_df = checkpoint(_aggregate_sales_history(sales_df, cut_off))
    sum_cols = [
        name for name in history_df.columns if name.startswith(tuple(_ORIGIN_OFFSETS))
    ]
    totals = history_df.agg(
        zero_if_null(F.max("oldest")).alias("oldest"),
        *(F.sum(name).alias(name) for name in sum_cols),
    ).first()

    def forecast(origin: str, half_life: int) -> Column:
        weight_col = f"{origin}_{half_life}"
        if not totals[weight_col]:
            return F.lit(0.0)
        observed_days = min(LEVEL_DAYS, totals["oldest"] - _ORIGIN_OFFSETS[origin])
        return (
            F.col(weight_col)
            / totals[weight_col]
            * (totals[f"{origin}_level"] * HORIZON_DAYS / observed_days)
        )

    mae_exprs = (
        zero_if_null(F.avg(F.abs(forecast("rehearsal", days) - F.col("recent_units"))))
        for days in HALF_LIVES
    )
    _, best_half_life = min(zip(history_df.agg(*mae_exprs).first(), HALF_LIVES))
    return history_df.select(
        "product_id",
        "train_units",
        "recent_units",
        "actual_units",
        forecast("final", best_half_life).alias("forecast_units"),
    )


def product_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cut_off: date = AS_OF - timedelta(HORIZON_DAYS),
    lake_dir: str | None = None,
) -> DataFrame:
    """Write each product's forecast for the 14 days starting at `cut_off`, with actuals to date for that period."""
    warehouse = Warehouse(spark, data_dir, lake_dir)
    return warehouse.lake.replace(
        "gold.product_demand_forecast",
        forecast_demand(warehouse.product_sales(), cut_off),
    )
