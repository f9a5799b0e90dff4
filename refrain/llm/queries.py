"""Jobs that apply each operator to a whole table of a folder of ``<name>.parquet`` tables.

Each takes ``(spark, tables_dir)`` and returns one small row per input row; the operators
themselves return texts, spans, ids and files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.llm.dialogues import perspectives
from refrain.llm.exact import exact_groups
from refrain.llm.fingerprints import near_copies
from refrain.llm.language import identify_languages
from refrain.llm.mixing import mix_sources
from refrain.llm.packing import pack_documents
from refrain.llm.passages import without_repeats
from refrain.llm.periodic import collapse_runs
from refrain.llm.pieces import PieceModel, piece_report
from refrain.llm.spelling import group_spellings
from refrain.llm.token_files import round_trip
from refrain.llm.tokens import tokenizer_json
from refrain.llm.vectors import near_vectors
from refrain.sources.tables import read_table


def pack_token_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences of 2048."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_json("byte_bpe_50k.json"), end_id=0)


def write_and_read_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the corpus as compressed token files and show what they read back as."""
    return round_trip(read_table(spark, tables_dir, "documents"), tokenizer_json("word_bpe_49k.json"), end_id=2)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find identical documents and keep the newest, the one with the largest id."""
    return exact_groups(read_table(spark, tables_dir, "documents"), keep="largest")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 20 words or more that occur earlier in the corpus."""
    return without_repeats(read_table(spark, tables_dir, "documents")).drop("text")


def fingerprint_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose 3-word SimHash fingerprints differ in at most 2 bits."""
    return near_copies(read_table(spark, tables_dir, "documents"), shingle=3, radius=2)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document."""
    return identify_languages(read_table(spark, tables_dir, "documents"))


def embedding_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group vectors whose cosine is 0.95 or more."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"), least=0.95)


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn every conversation into one training example per participant."""
    return perspectives(read_table(spark, tables_dir, "conversations"))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document into pieces and show that decoding gives its text back."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = PieceModel(f.read())
    return piece_report(read_table(spark, tables_dir, "documents"), model)


def mix_document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the sources of all documents 5 to 2 to 1, repeating, with no document taken more than 3 times."""
    return mix_sources(read_table(spark, tables_dir, "documents"), weights=(5, 2, 1), repeats=3)


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Number of runs of each document, its longest one, and digests of all runs and of the text without repeats."""
    found = collapse_runs(docs, least=12)
    # The first run of the greatest length, and of those the one with the smallest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"])), "")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every word of 7 letters or more that occurs twice, with the frequent word it may be a misspelling of."""
    return group_spellings(docs, shortest=7, least=2, ratio=10)
