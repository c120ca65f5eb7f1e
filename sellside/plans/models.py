"""Prediction jobs: likely sales among live listings, and price estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellside.operators import models as M
from sellside.sources.tables import load


def predict_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale probability of each live listing, learned from listings that sold or ended unsold."""
    listings = load(spark, tables_dir, "listings")
    train = M.sale_training_rows(listings).checkpoint(eager=True)
    model = M.fit_sale_model(train)
    return M.score_live(model, listings)


def predict_sold_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated sale price of each unsold listing, learned from sold listings."""
    listings = load(spark, tables_dir, "listings")
    train = M.price_training_rows(listings).checkpoint(eager=True)
    model = M.fit_price_model(train)
    return M.estimate_unsold(model, listings)
