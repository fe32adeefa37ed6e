"""Predict the category of products exported without one.

A multinomial naive Bayes model over the words of the whole title and
description, the manufacturer and the supplier, built from Spark
aggregations: counts per (label, token) and per label. Scoring joins each
target's tokens to the (token, label) table, so only labels sharing a token
with the row are scored and nothing is crossed with the label list; a row
with no known token gets the most frequent label.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relnorm.functions import blank_or_null, trim_spaces
from relnorm.sinks import TableStore
from relnorm.sources import Exports

# Additive smoothing of token counts.
ALPHA = 1.0
# Rows whose line number is divisible by this are held out to measure accuracy.
HOLDOUT_EVERY = 10
WORD_SPLIT = r"[^\p{L}\p{N}]+"


def _words(col: str) -> F.Column:
    return F.split(F.lower(F.coalesce(F.col(col), F.lit(""))), WORD_SPLIT)


def product_tokens(rows: DataFrame, key: list[str]) -> DataFrame:
    """Distinct feature tokens of each row: words plus manufacturer and supplier tags."""
    tags = F.array(F.concat(F.lit("m:"), F.lower(trim_spaces("manufacturer"))),
                   F.concat(F.lit("s:"), F.lower(trim_spaces("supplier"))))
    toks = F.array_distinct(F.filter(F.concat(_words("title"), _words("description"),
                                              F.array_compact(tags)),
                                     lambda t: t != ""))
    return rows.select(*key, F.explode(toks).alias("token"))


def labelled(product_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(labelled rows with ``label``, unlabelled target rows), copies counted once."""
    rows = product_rows.dropDuplicates(["src_file", "line_no"])
    has = ~blank_or_null("category")
    train = rows.where(has).withColumn("label", F.lower(trim_spaces("category")))
    return train, rows.where(~has)


@dataclass
class CategoryModel:
    """Token weights, per-label base scores and the fallback label of a trained model."""
    token_weights: DataFrame  # token, label, weight = log((n + a) / a)
    label_base: DataFrame     # label, prior, unseen = log(a / (N_l + a V))
    default_label: str | None


def train(train_rows: DataFrame, alpha: float = ALPHA) -> CategoryModel:
    """Fit the naive Bayes model on rows carrying ``label``."""
    key = ["src_file", "line_no"]
    toks = product_tokens(train_rows, key + ["label"])
    counts = toks.groupBy("label", "token").agg(F.count(F.lit(1)).alias("n"))
    per_label = counts.groupBy("label").agg(F.sum("n").alias("tokens"))
    docs = train_rows.groupBy("label").agg(F.count(F.lit(1)).alias("docs"))
    vocab = counts.select("token").distinct().count()
    total_docs = train_rows.count()
    base = (docs.join(per_label, "label", "left")
            .select("label",
                    F.log(F.col("docs") / F.lit(total_docs)).alias("prior"),
                    F.log(F.lit(alpha) / (F.coalesce("tokens", F.lit(0)) + F.lit(alpha * vocab)))
                    .alias("unseen")))
    weights = counts.select("token", "label",
                            F.log((F.col("n") + F.lit(alpha)) / F.lit(alpha)).alias("weight"))
    top = docs.orderBy(F.desc("docs"), "label").first()
    return CategoryModel(weights, base, top["label"] if top else None)


def predict(model: CategoryModel, rows: DataFrame, key: list[str]) -> DataFrame:
    """``key`` columns with ``predicted_category`` and ``confidence`` in [0, 1]."""
    toks = product_tokens(rows, key)
    size = toks.groupBy(*key).agg(F.count(F.lit(1)).alias("_len"))
    hits = toks.join(model.token_weights, "token").groupBy(*key, "label").agg(
        F.sum("weight").alias("_w"))
    scored = (hits.join(model.label_base, "label").join(size, key)
              .select(*key, "label",
                      (F.col("prior") + F.col("_len") * F.col("unseen") + F.col("_w")).alias("s")))
    best = scored.groupBy(*key).agg(
        F.max(F.struct("s", "label")).alias("_best"),
        F.collect_list("s").alias("_all"))
    conf = F.lit(1.0) / F.aggregate(
        "_all", F.lit(0.0), lambda acc, s: acc + F.exp(s - F.col("_best.s")))
    preds = best.select(*key, F.col("_best.label").alias("predicted_category"),
                        conf.alias("confidence"))
    missing = rows.select(*key).join(preds.select(*key), key, "left_anti")
    fallback = missing.select(*key, F.lit(model.default_label).alias("predicted_category"),
                              F.lit(0.0).alias("confidence"))
    return preds.unionByName(fallback)


def holdout_accuracy(product_rows: DataFrame, every: int = HOLDOUT_EVERY) -> DataFrame:
    """Accuracy on labelled rows with ``line_no % every == 0``, trained on the rest."""
    rows, _ = labelled(product_rows)
    held = F.col("line_no") % every == 0
    model = train(rows.where(~held))
    key = ["src_file", "line_no"]
    test = rows.where(held)
    preds = predict(model, test, key)
    scored = test.select(*key, "label").join(preds, key, "left")
    return scored.agg(
        F.count(F.lit(1)).alias("held_out_rows"),
        F.sum(F.when(F.col("predicted_category") == F.col("label"), 1).otherwise(0))
        .alias("correct")).withColumn("accuracy", F.col("correct") / F.col("held_out_rows"))


def infer_missing_category(spark: SparkSession, source_dir: str,
                           store_root: str | None = None) -> DataFrame:
    """Predicted categories for products exported without one.

    Held-out accuracy of the same model is written to ``category_model_accuracy``.
    """
    products = Exports(spark, source_dir).products
    store = TableStore.for_new_run(spark, store_root)
    store.replace("category_model_accuracy", holdout_accuracy(products))
    train_rows, targets = labelled(products)
    key = ["src_file", "line_no"]
    preds = predict(train(train_rows), targets, key)
    return (targets.select(*key, "article").join(preds, key)
            .select(*key, "article", "predicted_category", "confidence"))
