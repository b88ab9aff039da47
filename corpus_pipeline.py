"""From raw documents to training tokens: the stages of corpus preparation in their order.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as Parquet and
read again as the next stage's documents. All but the last keep the columns of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larkspur.llm import decontamination, ngram_join, quality_rules, source_mix, token_files
from larkspur.llm.storage import documents, stored

STAGES = [
    ("quality rules", quality_rules.keep_prose),
    ("near-duplicates", ngram_join.one_of_each_group),
    ("benchmark decontamination", decontamination.drop_leaking),
    ("source mix", source_mix.mix_sources),
    ("token files", token_files.tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the result lists the tokenized documents."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
