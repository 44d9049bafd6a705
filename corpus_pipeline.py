"""Training data from raw documents: filtered, deduplicated, mixed and packed.

Each stage takes (spark, docs, data_dir) and returns the next one's documents;
the last returns the packed sequences.  ``run`` writes every stage as Parquet to
a new folder in the session's checkpoint directory and reads it back, so a stage
never repeats the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectio.llm import mixing, packing, run_length_index, simhash, toxicity
from sectio.llm.jobs import tokenizer_path
from sectio.session import run_folder
from sectio.sources.tables import read_table


def _in_small_batches(spark: SparkSession) -> None:
    """Hand whole texts to Python some hundreds at a time: a long one then has room beside few others."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents whose toxicity reaches the threshold."""
    _in_small_batches(spark)
    return toxicity.clean_documents(docs, read_table(spark, data_dir, "labels", ["doc_id", "toxic"]))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    _in_small_batches(spark)
    return simhash.one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages out of the texts that occur more than once."""
    _in_small_batches(spark)
    return run_length_index.without_repeated_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents, some of them twice, so that sources reach their target weights."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 2048."""
    _in_small_batches(spark)
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
