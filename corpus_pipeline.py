"""The corpus pipeline: from raw documents to training batches.

Each stage takes the documents that the stage before has kept, and the folder of tables for
the labels and benchmark items. Every stage but the last returns documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassenbuch.llm.decontamination import remove_leaks
from kassenbuch.llm.packing import pack
from kassenbuch.llm.quality import judge_quality, learn_from_labels
from kassenbuch.llm.secrets import redact_secrets
from kassenbuch.llm.shingle_join import keep_one_of_each
from kassenbuch.llm.tables import table
from kassenbuch.llm.tokens import default_tokenizer, with_token_ids
from kassenbuch.session import materialize


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the fixed limits or the learned rules reject."""
    rules = learn_from_labels(docs, table(spark, sf_dir, "labels"))
    return judge_quality(docs, rules).where("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    return remove_leaks(docs, table(spark, sf_dir, "benchmark"))


def replace_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials and keys in the texts."""
    return redact_secrets(docs)


def form_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the token ids of all texts to batches of similar length; each piece carries its ids."""
    return pack(with_token_ids(docs, default_tokenizer()), F.size("ids"), ids=F.col("ids"))


STAGES = [
    ("quality", reject_low_quality),
    ("near copies", drop_near_copies),
    ("decontamination", cut_benchmark_passages),
    ("secrets", replace_secrets),
    ("packing", form_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written before the next stage reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
