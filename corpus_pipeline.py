"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame that is written and read
again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.llm.exact import exact_groups
from refrain.llm.fingerprints import near_copies
from refrain.llm.language import UNKNOWN, fit_languages, held_out, language
from refrain.llm.packing import pack_documents
from refrain.llm.passages import without_repeats
from refrain.llm.staging import staged
from refrain.llm.tokens import tokenizer_json
from refrain.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Set every document's ``lang`` to the predicted one; drop null texts and texts without a letter, which have none.

    Labels serve to learn from and are replaced like missing ones.  Without any label, ``lang`` stays as it is.
    """
    model = fit_languages(docs.where(~held_out()))
    if model is None:  # no text has a language label to learn from
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Exploded, so that the filter does not repeat the prediction.
    found = docs.withColumn("_found", F.explode(F.array(language(model, F.col("text"))))).where(F.col("_found.lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.col("_found.lang_pred")).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the newest of identical documents."""
    dropped = exact_groups(docs, keep="largest").where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of every group with near fingerprints."""
    dropped = near_copies(docs, shingle=3, radius=2).where("doc_id != component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 20 words or more that occur earlier; drop documents that are left without words."""
    carry = [c for c in docs.columns if c not in ("doc_id", "text")]
    cut = without_repeats(docs, window=20, carry=carry).where("n_words > n_removed")
    if "n_chars" in carry:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 2048."""
    return pack_documents(docs, tokenizer_json("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("passage deduplication", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces of what is kept."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
