"""From raw documents to packed training sequences.

The stages clean texts and drop poor ones, remove lines that repeat across documents, keep one
document of each group of near copies, mask secrets, and pack what is left into sequences. Every
stage reads what the one before it has written, so a run can be inspected after each step.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relnorm.llm.line_dedup import drop_repeated_lines
from relnorm.llm.line_rules import clean_documents
from relnorm.llm.packing import TOKENIZER_FILE, pack_texts
from relnorm.llm.secrets import mask_secrets
from relnorm.llm.shingle_join import group_similar
from relnorm.session import shared_dir


def _with_text(rows: DataFrame, text: Column, docs: DataFrame) -> DataFrame:
    """The columns of `docs` from `_row`, with another text and its length."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*(new.get(c, F.col("_row")[c]).alias(c) for c in docs.columns))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove bad lines, and documents that fail the quality rules; NULL texts go."""
    judged = clean_documents(docs.select("text", F.struct(*docs.columns).alias("_row")))
    # A filter would move below the rules and have them worked out twice; unpacking an array doesn't.
    verdict = F.array(F.struct("clean_text", "kept"))
    judged = judged.select("_row", F.inline(F.filter(verdict, lambda found: found["kept"])))
    return _with_text(judged, F.col("clean_text"), docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier one; near copies of one document stay whole for the next stage."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, once.

    Documents without an id can't be told apart and stay.
    """
    groups = group_similar(docs.where("doc_id IS NOT NULL"))
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    rows = docs.select("doc_id", F.xxhash64("text").alias("code"), F.struct(*docs.columns).alias("row"))
    kept = rows.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "code"])
    return kept.select("row.*").union(docs.where("doc_id IS NULL"))


def mask_found_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts by the kind of secret."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the texts and pack them into sequences of 4096 tokens, one row per piece."""
    return pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("quality_rules", keep_good_texts),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", mask_found_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the result of each is kept in the shared folder."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
