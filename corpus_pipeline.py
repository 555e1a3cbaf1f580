"""From raw documents to training tokens, in five stages.

Every stage accepts an empty table, null and empty texts, and repeated rows. Every stage takes (spark, docs, data_dir) and works on all documents that the one before it kept; ``run`` writes each
stage's result to the shared checkpoint folder and reads it again. All stages but the last return the columns
of ``documents``. TOKENIZER_DIR names the folder of the tokenizer files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.llm import bpe_table, language_id, line_dedup, minhash, source_mix
from emberflow.llm.queries import MIX_MOST, MIX_SHARE, MIX_WEIGHTS, tokenizer_file
from emberflow.sources.tables import materialize, table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter (null and empty texts too) and those in a language that no model knows."""
    named = language_id.identify(docs, language_id.train(docs))
    return named.filter(~F.col("lang_foreign")).select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep each line of ten characters or more in the document of smallest id that has it; null texts stay null."""
    left = line_dedup.drop_repeated_lines(docs)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its runs of five words; texts without words stay."""
    return minhash.drop_near_duplicates(docs, words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target sizes. A null source is one of its own."""
    return source_mix.mix_sources(docs, MIX_WEIGHTS, MIX_SHARE, MIX_MOST)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` (unsigned 32-bit little-endian) and the text ``decoded`` from them, none for null texts."""
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    encoded = bpe_table.encode_texts(docs, vocabulary, with_decoded=True)
    n_tokens = F.expr("cast(octet_length(ids) / 4 as bigint)")
    return encoded.select("doc_id", n_tokens.alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_shared_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("source mixing", mix_sources),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
