"""Per-product, per-category and unit price modelling jobs, and the sales forecast."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import forecast, least_absolute, per_product
from tillroll.models.price_factors import fit_price_factors
from tillroll.operators import price_outliers
from tillroll.plans import inputs
from tillroll.runtime.execution import releasing_stages, write_and_read
from tillroll.runtime.outputs import resolve_output_folder


def product_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares sales model for each product with at least 30 complete orders."""
    return per_product.product_models(inputs.dated_sales(spark, data_dir))


@releasing_stages()
def least_absolute_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a least absolute deviations model per category, which is robust to data entry errors.

    The results are written to `fits`, where `settled` indicates whether a category's fit provably
    converged to within tolerance of the optimum. A warning is logged if any did not.
    """
    fits_df = least_absolute.least_absolute_fit(inputs.labelled_rows(spark, data_dir))
    return write_and_read(
        fits_df, f"{resolve_output_folder(spark, output_dir)}/fits"
    ).drop("settled")


def sales_factor_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit multiplicative category, region and month unit price factors and write them to `factors`."""
    fit = fit_price_factors(inputs.dated_sales(spark, data_dir))
    fit.factors.write.parquet(
        f"{resolve_output_folder(spark, output_dir)}/factors", "overwrite"
    )
    return fit.cells


def unit_price_clipping(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each product's sigma-clipped mean unit price and write outliers to `removed` for review."""
    unit_prices_df = price_outliers.with_unit_price(inputs.ledger(spark, data_dir))
    bounds_df = price_outliers.compute_clipping_bounds(unit_prices_df)
    outliers_path = f"{resolve_output_folder(spark, output_dir)}/removed"
    price_outliers.removed_rows(unit_prices_df, bounds_df).write.parquet(
        outliers_path, "overwrite"
    )
    return price_outliers.clipping_summary(bounds_df)


def monthly_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next year's monthly sales per region and category, and backtest on the last year."""
    return forecast.monthly_sales_forecast(inputs.dated_sales(spark, data_dir))
