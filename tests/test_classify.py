"""Category inference: held-out accuracy and well-formed predictions."""

from __future__ import annotations

from pyspark.sql import functions as F

from relnorm.plans import classify
from relnorm.sources import Exports
from tests.conftest import data_dir


def test_held_out_accuracy(spark):
    products = Exports(spark, data_dir("sf0.1")).products
    report = classify.holdout_accuracy(products).first()
    assert report.held_out_rows > 0
    assert report.accuracy >= 0.9


def test_every_target_gets_a_known_label(spark, store_root):
    sf = data_dir("sf0.01")
    preds = classify.infer_missing_category(spark, sf, store_root)
    products = Exports(spark, sf).products
    train, targets = classify.labelled(products)
    labels = {r.label for r in train.select("label").distinct().collect()}
    rows = preds.collect()
    assert len(rows) == targets.count()
    assert all(r.predicted_category in labels and 0.0 <= r.confidence <= 1.0 for r in rows)
    assert preds.where(F.col("confidence").isNull()).count() == 0
