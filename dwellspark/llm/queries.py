"""Jobs of ``(spark, tables_folder) -> DataFrame`` that run each text operator over a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellspark.config import materialize
from dwellspark.llm.decontaminate import benchmark_leaks
from dwellspark.llm.language_id import identify_language, train_tagger
from dwellspark.llm.line_dedup import dedup_lines
from dwellspark.llm.mixing import mix_sources
from dwellspark.llm.packing import pack_pieces, token_pieces
from dwellspark.llm.simhash import near_duplicates
from dwellspark.llm.substring_dedup import remove_repeated_passages
from dwellspark.llm.toxicity import score_toxicity, train_scorer
from dwellspark.llm.whitening import whitened_embeddings
from dwellspark.sources.tables import read_table


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint in hex and the smallest doc_id among its near-duplicates."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item's words that tiles cover."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn, takes from each document; longer texts are likelier."""
    mixed = mix_sources(read_table(spark, folder, "documents"), merit=F.log2(F.coalesce(F.length("text"), F.lit(0)) + 2))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by hash of the id, is held out from training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    tagger = train_tagger(docs.where(~held_out))
    found = identify_language(docs.select("doc_id", "text"), tagger)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of them, by hash of the id, is held out from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, folder, "labels").where(~held_out & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    found = score_toxicity(docs, train_scorer(docs, labels))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, exactly or within two character edits."""
    found = dedup_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_removed", "text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document keeps once passages of 13 words held by an earlier document are removed."""
    found = remove_repeated_passages(read_table(spark, folder, "documents"), window=13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four components of most variance, each scaled to variance 1."""
    found = whitened_embeddings(read_table(spark, folder, "embeddings"))
    # A deviation beyond 64 bits, which takes tens of millions of vectors, is NULL here and exact in the operator's result.
    return found.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4,096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(read_table(spark, folder, "documents"), tokenizer, capacity=4096)
    return pack_pieces(materialize(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces"), capacity=4096)
