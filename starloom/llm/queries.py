"""Queries that apply the operators to a folder of tables, given a SparkSession and the folder path.

The folder contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``pages``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    inline,
    lower,
    sha2,
    size,
    substring,
)

from starloom.llm.decontamination import measure_contamination
from starloom.llm.documents import read_table
from starloom.llm.exact_dedup import find_exact_duplicates
from starloom.llm.html_extraction import extract_main_text
from starloom.llm.jaccard_join import find_near_duplicate_groups
from starloom.llm.licenses import scan_licenses
from starloom.llm.packing import ID_BYTES, default_tokenizer_path, pack_documents
from starloom.llm.quality import (
    QUALITY_THRESHOLD,
    is_held_out,
    quality_score,
    train_quality_model,
)
from starloom.llm.warc import build_capture_index, read_warc, write_warc
from starloom.scratch import scratch_folder


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing menus, ads and other boilerplate."""
    return extract_main_text(
        read_table(spark, folder, "pages").select("page_id", "url", "html")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the location of each chunk."""
    docs = read_table(spark, folder, "documents")
    sequences_df = pack_documents(
        docs, default_tokenizer_path(), length=1024, end_id=0, pad_powers_of_two=False
    )
    chunks_df = sequences_df.select("sequence_id", "token_ids", inline("pieces"))
    token_ids = substring(
        "token_ids", col("offset") * ID_BYTES + 1, col("length") * ID_BYTES
    )
    checksum = crc32(token_ids).alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses declared in each document and how restrictive they are."""
    licenses_df = scan_licenses(read_table(spark, folder, "documents"))
    return licenses_df.withColumns(
        {name: array_join(name, ",") for name in ("licenses", "sentence_ids")}
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicate_groups(
        read_table(spark, folder, "documents"), words=4, threshold=0.85
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that are covered by 10-grams from the benchmark."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return measure_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back and list the records."""
    archive_dir = scratch_folder(spark, "archives")
    write_warc(
        read_table(spark, folder, "pages"), archive_dir, datetime.now(timezone.utc)
    )
    return build_capture_index(read_warc(spark, archive_dir)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Train a quality model with a 20% holdout and score every document."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    model = train_quality_model(docs, labels.where(~is_held_out()))
    scored_df = docs.select(
        "doc_id", is_held_out().alias("held_out"), quality_score(model).alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical copy retained by exact deduplication."""
    duplicates_df = find_exact_duplicates(read_table(spark, folder, "documents"))
    return duplicates_df.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest"
    )
