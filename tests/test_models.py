"""Prediction jobs: held-out accuracy on rows the test builds, and runs on stored listings."""

from __future__ import annotations

import random
from decimal import Decimal

from sellside.operators import models as M
from sellside.plans import models as P

DDL = ("id long, category string, condition string, title string, status string, list_price decimal(18,2), "
       "sold_price decimal(18,2), watchers long, relist_count long")


def _rows(n, seed, all_sold=False):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        cat = rnd.choice(["Toys", "Books", None])
        watchers = rnd.randint(0, 20)
        price = Decimal(rnd.randint(5, 200))
        sells = watchers + (5 if cat == "Toys" else 0) + rnd.gauss(0, 2) > 12
        status = rnd.choice(["sold", " Sold"]) if sells else rnd.choice(["archived", "Ended"])
        sold = (price * Decimal("1.3") if cat == "Books" else price * Decimal("0.9")).quantize(Decimal("0.01"))
        word = "vintage" if rnd.random() < 0.5 else "plain"
        if word == "vintage":
            sold = (sold * 2).quantize(Decimal("0.01"))
        if all_sold:
            status, sells = "sold", True
        rows.append((i, cat, rnd.choice(["New", "Used", None]), f"{word} item {i}", status, price,
                     sold if sells else None, watchers, rnd.randint(0, 3)))
    return rows


def test_sale_model_held_out_accuracy(spark):
    train = spark.createDataFrame(_rows(1500, 1), DDL)
    test = spark.createDataFrame(_rows(500, 2), DDL)
    model = M.fit_sale_model(M.sale_training_rows(train))
    scored = model.transform(M.sale_training_rows(test)).select("label", "prediction").collect()
    accuracy = sum(r.label == r.prediction for r in scored) / len(scored)
    assert accuracy > 0.85


def test_price_model_held_out_error(spark):
    rows = _rows(2000, 3, all_sold=True)
    train = spark.createDataFrame(rows[:1500], DDL)
    test = spark.createDataFrame(rows[1500:], DDL)
    model = M.fit_price_model(M.price_training_rows(train))
    pred = model.transform(M.price_training_rows(test)).select("label", "prediction").collect()
    mae = sum(abs(r.label - r.prediction) for r in pred) / len(pred)
    assert mae < 0.15


def test_prediction_jobs_cover_the_right_rows(spark, sf001):
    listings = spark.read.parquet(f"{sf001}/listings.parquet")
    live = M.features(listings).where("f_status = 'listed'").count()
    scores = P.predict_sale(spark, sf001)
    assert scores.count() == live
    assert scores.where("sale_probability < 0 OR sale_probability > 1 OR sale_probability IS NULL").count() == 0
    unsold = M.features(listings).where("f_status IS NULL OR f_status NOT IN ('sold', 'returned')").count()
    prices = P.predict_sold_price(spark, sf001)
    assert prices.count() == unsold
    assert prices.where("estimated_price IS NULL OR estimated_price < 0").count() == 0
