"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of ``(spark, docs, data_dir)``. Its result is written
to the shared checkpoint folder and read back as the next stage's documents,
so a failure costs one stage and no lineage grows. All stages but the last
return the columns they were given. An empty table stays empty; what a stage
does with null, empty and repeated rows is said at its operator.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landml.llm.contamination import drop_contaminated
from landml.llm.lines import drop_shared_lines
from landml.llm.packing import pack
from landml.llm.quality import keep_good_documents
from landml.llm.simhash import keep_first_copies
from landml.plans.workspace import new_run_dir, write_table


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that resemble those labelled as good."""
    return keep_good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The same documents without lines that ten or more sources share; ``n_chars`` follows the new text."""
    cleaned, n_removed = drop_shared_lines(docs)
    n_chars = F.when(F.col(n_removed) > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group within 3 bits of SimHash over 3-word shingles."""
    return keep_first_copies(docs)


def remove_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, edited copies included."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The parts of all documents in sequences of 8,192 characters, with their text."""
    return pack(docs, with_text=True)


STAGES = [
    ("quality classifier", filter_quality),
    ("line dedup", remove_shared_lines),
    ("SimHash near-dedup", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_copies),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, data_dir), os.path.join(folder, str(k)))
    return docs
