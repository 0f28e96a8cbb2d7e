"""The operators applied to whole tables of a folder, one function per report.

The tokenizer's file is looked for in the folder that TOKENIZER_DIR names, unless a path
is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm.alignment import align_tokens
from plover.llm.bpe import encode_texts, token_count
from plover.llm.decontamination import mark_benchmark_quotes
from plover.llm.language import fit_languages, identify_languages
from plover.llm.minhash_dedup import group_near_duplicates
from plover.llm.packing import pack_documents
from plover.llm.substring_dedup import remove_repeated_windows
from plover.llm.suffix_dedup import remove_repeated_passages
from plover.llm.term_search import rank_texts
from plover.llm.vector_dedup import link_similar_vectors
from plover.llm.vector_search import highest_inner_products
from plover.llm.warc import archive_records, page_number, read_archive, write_archive
from plover.session import run_folder

TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 0"


def tokenizer_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def texts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")


def repeated_word_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words removed as repeated, and the digest of the kept text."""
    kept = remove_repeated_windows(texts(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its group of texts with at least 80 % of their 4-word shingles in common."""
    groups = group_near_duplicates(texts(spark, folder), shingle=4, percent=80)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the predicted language; a fifth of the documents is held out from learning."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_languages(documents.where(f"not ({HELD_OUT})").select("text", "lang"))
    found = identify_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "lang_pred", "score", "lang_spans")


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Per piece of a document: its place in a training sequence and a checksum of its ids."""
    pieces = pack_documents(texts(spark, folder), tokenizer_path(tokenizer))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector: the 20 others with the highest whole-number inner product."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return highest_inner_products(vectors, F.col("vec_id") % 20 == 0, k=20)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, bytes and spans removed as repeated, and the digest of the rest."""
    kept = remove_repeated_passages(texts(spark, folder))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def similar_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: others with a cosine of at least 0.9, and its group."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return link_similar_vectors(vectors).select("vec_id", "n_links", "component_id", "kept")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to an archive and describe the records read back from it."""
    archive = run_folder(spark, "archive")
    write_archive(archive_records(spark.read.parquet(f"{folder}/pages.parquet")), archive)
    records = read_archive(spark, archive)
    # A revisit has no payload of its own; its headers describe the one it refers to.
    stored = F.regexp_replace("payload_digest", "^sha256:", "")
    return records.select(
        page_number(F.col("record_id")).alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), stored).alias("payload_digest"),
        "record_type",
        page_number(F.col("refers_to")).alias("refers_to"),
    )


def encoded_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Per document: token count and digests of its ids and of the text decoded from them."""
    encoded = encode_texts(texts(spark, folder), tokenizer_path(tokenizer), decoded=True)
    return encoded.select(
        "doc_id", token_count(F.col("token_ids")).alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded_text", 256).alias("decoded_sha256")
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words that also stand in a benchmark item's window of ten words, and those items."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text")
    marked = mark_benchmark_quotes(texts(spark, folder), items, window=10)
    names = F.sha2(F.array_join("quoted_items", ",").cast("binary"), 256).alias("items_sha256")
    return marked.select("doc_id", "n_words", "n_hit", F.size("quoted_items").cast("long").alias("n_items"), names, "contaminated")


def texts_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """For every benchmark item: the ten documents that match its terms best."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text")
    return rank_texts(texts(spark, folder), items, k=10)


def aligned_tokenizers(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per document: how the tokens of a byte-level and a piece tokenizer align, and how common their links are."""
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(texts(spark, folder), os.path.join(files, BYTE_FILE), os.path.join(files, PIECE_FILE))
    digest = F.when(F.col("n_a") == 0, F.lit("")).otherwise(F.sha2("token_groups", 256)).alias("groups_sha256")
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest)
