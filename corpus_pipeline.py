"""From raw documents to packed training sequences, one stored table per stage.

``STAGES`` are applied in order; each takes (spark, docs, folder) and works on all rows
that the one before kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm.language import UNKNOWN, fit_languages, identify_languages
from plover.llm.minhash_dedup import group_near_duplicates
from plover.llm.packing import pack_documents
from plover.llm.queries import tokenizer_path
from plover.llm.suffix_dedup import remove_repeated_passages
from plover.session import run_folder

# 51 words take at least this many bytes in any language: one for each word and each gap.
PASSAGE_BYTES = 101
# A stretch of repeated passages goes if it spans this many words or bytes.
LEAST_STRETCH = 51, 400


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Label every text with its language; texts without any letter go.

    If no document has a label to learn from, none is judged.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs
    known = identify_languages(docs, model).where(F.col("lang_pred") != UNKNOWN)
    return known.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicate texts only the document with the smallest id stays."""
    return group_near_duplicates(docs).where("kept").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out of every text the passages of at least 51 words or 400 bytes that occur elsewhere too."""
    cut = remove_repeated_passages(docs, passage=PASSAGE_BYTES, as_text=True, least=LEAST_STRETCH)
    return cut.withColumns({"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts and pack them into training sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; tables between stages go to the shared folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stored = run_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{stored}/{number}")
        docs = spark.read.parquet(f"{stored}/{number}")
    return docs
