"""The corpus operators applied to the stored tables, one function per job.

Each takes a session and the folder that holds the tables, and returns the
operator's result with digests of texts in place of the texts themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.llm import (
    collocations,
    decontaminate,
    label_shards,
    language_id,
    lexical_search,
    line_index,
    packing,
    page_wrappers,
    personal_data,
    prefix_hash,
    shingle_join,
    warc_records,
)
from zonal.session import scratch_path
from zonal.sources.tables import read_table


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents by five-word shingles."""
    docs = read_table(spark, folder, "documents")
    return shingle_join.similar_documents(docs, percent=75, length=5)


def common_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    index = line_index.update_index(docs, min_docs=10)
    cleaned = line_index.drop_common_lines(docs, index)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark."""
    docs = read_table(spark, folder, "documents")
    found = decontaminate.find_contamination(docs, read_table(spark, folder, "benchmark"), length=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2,048 tokens."""
    docs = read_table(spark, folder, "documents")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(docs, vocabulary, capacity=2048)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = lambda doc_id: F.crc32(F.col(doc_id).cast("string")) % 3 == 1
    model = language_id.learn_languages(docs.filter(~held_out("doc_id")))
    return language_id.identify_languages(docs, model).withColumn("held_out", held_out("doc_id"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edit of it, and how alike they are."""
    return prefix_hash.fingerprint_documents(read_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and spans."""
    docs = read_table(spark, folder, "documents")
    found = personal_data.find_personal_data(docs, personal_data.learn_tagger(docs))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ","
    )
    kinds = F.array(*map(F.lit, personal_data.KINDS))
    rank = lambda x: F.struct(x["start"], F.array_position(kinds, x["kind"]), x["end"], x["kind"])
    merged = F.array_sort(F.transform(F.concat("base", "added"), rank))
    spans = F.transform(
        merged, lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"))
    )
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(listed("base"), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record after a trip through web archive files."""
    path = scratch_path(spark, "archives")
    warc_records.write_archives(read_table(spark, folder, "pages"), path)
    chunks = warc_records.read_chunks(spark, path, payload=False)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return chunks.filter("last").select(columns)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in 40 shards of near-equal bytes."""
    placed = label_shards.shard_documents(read_table(spark, folder, "documents"), shards=40)
    return placed.selectExpr(
        "doc_id", "size", "text_crc32", "'bytes' AS law", "shard", "slot", "CAST(null AS INT) AS grown_shard"
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    pages = page_wrappers.extract_main_text(read_table(spark, folder, "pages"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    docs = read_table(spark, folder, "documents")
    return lexical_search.search(docs, read_table(spark, folder, "benchmark"), limit=20)


def word_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.find_collocations(read_table(spark, folder, "documents"))
