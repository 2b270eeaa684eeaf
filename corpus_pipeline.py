"""Preparation of a document table for training: five stages from raw documents to packed token sequences.

Each stage takes all documents that the one before it kept. Between stages the documents are stored as Parquet below the
folder named in ``spark.checkpoint.dir``, so a lost executor costs no more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalfold.llm.decontamination import without_benchmark
from signalfold.llm.folds import labelled
from signalfold.llm.near_copies import one_of_each_group
from signalfold.llm.packing import pack_documents
from signalfold.llm.personal_data import without_personal_data
from signalfold.llm.toxicity import toxicity_score
from signalfold.session import run_folder


def _measured(documents: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` of their present text."""
    kind = documents.schema["n_chars"].dataType
    return documents.withColumn("n_chars", F.length("text").cast(kind))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier accepts."""
    labels = labelled(spark.read.parquet(f"{sf_dir}/labels.parquet"), "toxic")
    return docs.where(toxicity_score(docs, labels, F.lit(False)) < 0.7)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each_group(docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that benchmark items hold too."""
    return _measured(without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return _measured(without_personal_data(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of at most 4,096 ids, as one row for each piece of a document."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", cut_benchmark),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; the result is what the last one returns."""
    folder, docs = run_folder(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if number < len(STAGES) - 1:
            docs.write.parquet(f"{folder}/{number}")
            docs = spark.read.parquet(f"{folder}/{number}")
    return docs
