"""The operators as jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sectio.llm import fm_index, hamming_search, mixing, packing, ppm, quality, run_length_index, simhash
from sectio.llm import source_divergence, token_alignment, toxicity
from sectio.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


def _documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", ["doc_id", "text", *more])


def tokenizer_path(folder: str | None = None, file: str = TOKENIZER_FILE) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file)


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Nearest neighbours of every hundredth vector among all, by the signs of their numbers."""
    return hamming_search.embedding_neighbours(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]), k)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's tokens, placed in sequences of 2048."""
    return packing.pack_documents(_documents(spark, data_dir), tokenizer or tokenizer_path())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix by source weights takes from every document."""
    return mixing.mix_sizes(_documents(spark, data_dir, "source"))


def earlier_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier document has."""
    return fm_index.remove_earlier_passages(_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    return toxicity.score_documents(_documents(spark, data_dir), read_table(spark, data_dir, "labels", ["doc_id", "toxic"]))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash and group of near duplicates of every document."""
    return simhash.near_duplicate_groups(_documents(spark, data_dir))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 200-byte strings that occur anywhere else."""
    return run_length_index.remove_repeated_passages(_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a model of four fifths of them."""
    return ppm.score_documents(_documents(spark, data_dir))


def token_alignment_scores(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common its links are."""
    files = [tokenizer_path(tokenizers, name) for name in (BYTE_LEVEL_FILE, PIECE_FILE)]
    return token_alignment.align_tokenizers(_documents(spark, data_dir), *files)


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's vocabulary lies from those of the same language, and its most telling terms."""
    return source_divergence.source_divergence(read_table(spark, data_dir, "documents", ["text", "lang", "source"]))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that are not held out."""
    labels = read_table(spark, data_dir, "labels", ["doc_id", "quality"])
    return quality.score_documents(_documents(spark, data_dir, "n_chars"), labels, ["n_chars"])
