"""How units sold move with price, discount and marketing spend."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.plans.sales import sales_clean_from

CAUSES = {"price": "price_effect", "discount_pct": "discount_effect", "marketing_spend": "marketing_effect"}
DRIVERS = "category string, sale_count long, intercept double, price_effect double, discount_effect double, marketing_effect double, r_squared double"
#: Causes whose correlation matrix has a smaller eigenvalue depend on each other.
LEAST_EIGENVALUE = 1e-10


def _fit(moments: dict) -> tuple:
    """Intercept, effects and r_squared of one group, from its means and covariances."""
    names = list(CAUSES)
    mean, spread = np.array([moments[f"mean_{x}"] for x in names]), np.sqrt([moments[f"{x}_{x}"] for x in names])
    nothing = (None,) * (len(names) + 2)
    if moments["sale_count"] <= len(names) or not (spread > 0).all():
        return nothing
    # Correlations don't depend on the causes' units.
    related = np.array([[moments["_".join(sorted((a, b)))] for b in names] for a in names]) / np.outer(spread, spread)
    if np.linalg.eigvalsh(related)[0] < LEAST_EIGENVALUE:
        return nothing
    with_units = np.array([moments[f"{x}_with_units"] for x in names])
    effects = np.linalg.solve(related, with_units / spread) / spread
    explained = float(effects @ with_units / moments["var_units"]) if moments["var_units"] > 0 else None
    return (float(moments["mean_units"] - effects @ mean), *map(float, effects), explained)


def sales_drivers(sales: DataFrame) -> DataFrame:
    """For each category the least-squares fit of ``units`` to price, discount and
    marketing spend, each effect with the others held equal, and the share of the
    variation that it explains. All are NULL where the rows don't fix one solution.

    Only means and covariances are computed over the sales, which Spark combines
    before the shuffle; the fit itself works on one row for each category."""
    names = list(CAUSES)
    usable = sales.filter("discount_pct IS NOT NULL AND marketing_spend IS NOT NULL")
    pairs = [(a, b) for k, a in enumerate(sorted(names)) for b in sorted(names)[k:]]
    moments = usable.groupBy("category").agg(
        F.count(F.lit(1)).alias("sale_count"), F.avg("units").alias("mean_units"), F.var_pop("units").alias("var_units"),
        *[F.avg(x).alias(f"mean_{x}") for x in names], *[F.covar_pop(x, "units").alias(f"{x}_with_units") for x in names],
        *[(F.var_pop(a) if a == b else F.covar_pop(a, b)).alias(f"{a}_{b}") for a, b in pairs],
    )

    def fit(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table in tables:
            rows = [(x["category"], x["sale_count"], *_fit(x)) for x in table.to_dict("records")]
            yield pd.DataFrame(rows, columns=[x.split()[0] for x in DRIVERS.split(", ")])

    return moments.mapInPandas(fit, DRIVERS)


def sales_drivers_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_drivers(sales_clean_from(spark, base_dir))
