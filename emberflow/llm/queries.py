"""The operators applied to whole tables of one folder.

Each function takes (spark, data_dir) and returns a digest per row of ``documents`` or ``embeddings``, so that
results can be compared without carrying the texts. Tokenizer files come from the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberflow.llm import (
    bpe_table, language_id, lexical_search, line_dedup, minhash, passage_dedup, ppm, prefix_hash, quality_rules, source_mix,
    token_files, vector_join,
)
from emberflow.session import checkpoint_root
from emberflow.sources.tables import table_path

MIX_WEIGHTS, MIX_SHARE, MIX_MOST = [3.0, 1.0, 2.0], 1.5, 2.0


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's place and checksum."""
    path = f"{checkpoint_root(spark)}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(_documents(spark, data_dir), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every text with the byte-level vocabulary and decode the ids again."""
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    return bpe_table.encode_texts(_documents(spark, data_dir), vocabulary, with_decoded=True).select(
        "doc_id", F.expr("cast(octet_length(ids) / 4 as bigint)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def edited_text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike each text's fingerprint is to that of an edited copy and of the next document."""
    return prefix_hash.compare_half_edits(_documents(spark, data_dir))


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines each document keeps once lines shared between documents stay in the first only."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", _sha256(F.coalesce("text", F.lit(""))).alias("kept_sha256")
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from each document."""
    sizes = source_mix.document_sizes(_documents(spark, data_dir))
    taken = source_mix.copies_by_document(sizes, MIX_WEIGHTS, MIX_SHARE, MIX_MOST)
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their runs of four words."""
    return minhash.near_duplicate_groups(_documents(spark, data_dir), words=4, percent=80)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more."""
    return vector_join.similar_vectors(spark.read.parquet(table_path(data_dir, "embeddings")), 0.95)


def _remainder(divisor: int) -> Column:
    """crc32 of the document id as text, which splits documents into training and held-out ones."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def text_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text by PPM and by single words; a tenth of the documents is held out of the training."""
    scored = ppm.score_texts(_documents(spark, data_dir), _remainder(10) != 0)
    held_out = (~F.col("training")).alias("held_out")
    return scored.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every text; a quarter of the documents is held out of the training."""
    docs = _documents(spark, data_dir)
    models = language_id.train(docs.filter(_remainder(4) != 2))
    held_out = F.coalesce(_remainder(4) == 2, F.lit(False)).alias("held_out")
    return language_id.identify(docs.select("doc_id", "text"), models).select(
        "doc_id", held_out, "lang_pred", F.col("lang_score").alias("score")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every text, learned from the labelled documents of three quarters."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    rules = quality_rules.train(docs, labels.filter(_remainder(4) != 2))
    held_out = F.coalesce(_remainder(4) == 2, F.lit(False)).alias("held_out")
    score = F.col("quality_score")
    return rules.score(docs).select("doc_id", held_out, score.alias("score"), (score >= 0.7).cast("int").alias("predicted"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    return lexical_search.rank_documents(_documents(spark, data_dir), items)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps once passages of 50 bytes or more stay in the first document only."""
    return passage_dedup.drop_repeated_passages(_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
