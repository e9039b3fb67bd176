"""Price elasticity: how sale line quantity responds to discounts from the list price."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    inline,
    least,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    transform,
    when,
)

from tillworks.functions import poslog
from tillworks.functions.values import number, safe_divide
from tillworks.operators.parsing import sales
from tillworks.sources.dataset import read_sales_feed


def fit_price_elasticity(messages: DataFrame) -> DataFrame:
    """Fit an OLS regression of log quantity on log(paid price / list price) per department.

    The fit is null if the price ratio is constant. If only the quantity is constant, the slope is 0
    and R-squared is null. Both checks use the raw values, as a variance is subject to rounding.
    """

    def to_observation(line: Column) -> Column:
        # Use whole cents so that equal price ratios give exactly equal quotients.
        return struct(
            line["department"].alias("department"),
            (number(line["unit_list_price"]) * 100).alias("listed"),
            (number(line["regular_sales_unit_price"]) * 100).alias("paid"),
            number(line["quantity"]).alias("quantity"),
        )

    def has_variation(name: str) -> Column:
        return F.min(name) < F.max(name)

    x, y = log("price_ratio"), log("quantity")
    stats = {
        "elasticity": when(has_variation("quantity"), regr_slope(y, x)).otherwise(0.0),
        "intercept": when(has_variation("quantity"), regr_intercept(y, x)).otherwise(
            F.min(y)
        ),
        "r_squared": when(has_variation("quantity"), regr_r2(y, x)),
    }
    lines = transform(poslog.live_lines("department"), to_observation)
    return (
        sales(messages, detailed=True, lines=lines)
        .select(inline("lines"))
        .dropna()
        .filter(least("listed", "paid", "quantity") > 0)
        .withColumn("price_ratio", safe_divide("paid", "listed"))
        .groupBy("department")
        .agg(
            count("*").alias("observations"),
            *(
                when(has_variation("price_ratio"), expr).alias(name)
                for name, expr in stats.items()
            ),
        )
    )


def discount_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each department's price elasticity from the feed's live sale lines."""
    return fit_price_elasticity(read_sales_feed(spark, data_dir))
