"""Predict a category from price and quantity.

The model stores the most likely category for each cell of a fine grid and a coarse (octave) grid,
plus an overall fallback. Each row is predicted from its finest cell with training data. Training
takes a single scan, and the cell count is bounded by the numeric types' range, not the data size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    log2,
    struct,
    when,
)

from tillgate.functions.prices import is_valid_price
from tillgate.operators.joins import join_lookup
from tillgate.session import materialize
from tillgate.sinks.output import OutputFolder
from tillgate.sources.tables import read_table

MODEL_GRIDS = ("fine", "octave")
BASELINE_GRIDS = ("octave",)

_BANDS_PER_OCTAVE = 4
_PRIOR_PSEUDOCOUNT = 40


def train_category_model(fact: DataFrame) -> DataFrame:
    """Fit a ``prediction`` for each ``grid`` and ``cell``. Ties go to the lowest category id.

    Each fine cell is smoothed with pseudocounts that follow its octave's category distribution.
    Sparse cells therefore shrink towards the octave prior, while dense ones follow their own counts.
    """
    counts = materialize(
        fact.filter(col("category_id").isNotNull())
        .groupBy(
            "category_id",
            *(cell.alias(grid) for grid, cell in _grid_cell_ids().items())
        )
        .agg(count("*").cast("double").alias("sales"))
    )
    # Each window partition has only one row per category.
    prior = col("sales") / F.sum("sales").over(Window.partitionBy("octave"))
    pseudocounts = (
        counts.groupBy("octave", "category_id")
        .agg(F.sum("sales").alias("sales"))
        .withColumn("sales", _PRIOR_PSEUDOCOUNT * prior)
        .join(counts.select("octave", "fine").distinct(), "octave")
    )

    def select_top_category(grid: str, cell: Column, sales: DataFrame) -> DataFrame:
        top_category = F.min(struct(-col("sales"), "category_id"))["category_id"]
        by_category = sales.groupBy(cell.cast("long").alias("cell"), "category_id")
        by_cell = by_category.agg(F.sum("sales").alias("sales")).groupBy("cell")
        return by_cell.agg(lit(grid).alias("grid"), top_category.alias("prediction"))

    return (
        select_top_category("fine", col("fine"), counts.unionByName(pseudocounts))
        .union(select_top_category("octave", col("octave"), counts))
        .union(select_top_category("overall", lit(0), counts))
    )


def predict_categories(
    df: DataFrame, model: DataFrame, output_col: str, grids: Sequence[str] = MODEL_GRIDS
) -> DataFrame:
    """Add ``output_col`` with the category predicted from each row's ``price`` and ``quantity``."""
    joined_df = df
    for grid in grids:
        lookup = model.filter(col("grid") == grid).select(
            "cell", col("prediction").alias(grid)
        )
        joined_df = join_lookup(
            joined_df.withColumn("cell", _grid_cell_ids()[grid]), lookup, ["cell"]
        )
    fallback = model.filter(col("grid") == "overall").select("prediction").scalar()
    return joined_df.select(*df.columns, coalesce(*grids, fallback).alias(output_col))


def predict_missing_category(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on the fact table and predict a category for every price and quantity in the source.

    Transactions that already have a category are used to report the accuracy of the model and of
    a baseline that uses only the price's order of magnitude.
    """
    folder = OutputFolder(spark, output)
    fact = read_table(spark, data_dir, "stored_fact")
    model = folder.replace("models/categories", train_category_model(fact))
    sales = (
        read_table(spark, data_dir, "customer_transaction")
        .filter(is_valid_price(col("price")))
        .groupBy(
            col("price").try_cast("double").alias("price"), "quantity", "category_id"
        )
        .agg(count("*").alias("row_count"))
    )
    predictions = folder.replace(
        "proposed_categories", predict_categories(sales, model, "predicted_category_id")
    )
    scored = predict_categories(
        predictions.dropna(subset="category_id"), model, "baseline", BASELINE_GRIDS
    )
    accuracy = scored.agg(
        _accuracy("predicted_category_id").alias("model_accuracy"),
        _accuracy("baseline").alias("baseline_accuracy"),
    )
    folder.replace("reports/category_accuracy", accuracy)
    return predictions


def _grid_cell_ids() -> dict[str, Column]:
    """Return a numeric cell id expression for each grid."""
    log_price = log2("price")
    # Buckets range from 0 (a single unit) to 63; null or zero quantities get a separate bucket.
    quantity_bucket = coalesce(
        ceil(log2(F.abs(col("quantity").cast("double")))), lit(99)
    )
    return {
        "fine": floor(log_price * _BANDS_PER_OCTAVE) * 100 + quantity_bucket,
        "octave": floor(log_price),
    }


def _accuracy(prediction_col: str) -> Column:
    correct = when(
        col(prediction_col) == col("category_id"), col("row_count")
    ).otherwise(0)
    return F.sum(correct) / F.sum("row_count")
