"""Documents to training sequences, in five stages.

Each stage takes (spark, docs, folder), works on all that its predecessor kept and
returns a DataFrame.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.llm import decontaminate, language_id, line_index, packing, shingle_join
from zonal.llm.tables import written
from zonal.sources.tables import read_table


#: Documents that a Python worker is sent at a time.
DOCUMENTS_PER_BATCH = 250


def _in_short_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Bound what an executor holds of long texts while ``stage`` runs.

    Spark reads the setting when the stage's result is written, so it stays set.
    """

    @functools.wraps(stage)
    def bounded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", DOCUMENTS_PER_BATCH)
        return stage(spark, docs, folder)

    return bounded


def _counted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


@_in_short_batches
def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the corpus's own labels teach."""
    return language_id.keep_known_languages(docs, language_id.learn_languages(docs))


@_in_short_batches
def without_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that ten or more documents share; documents left empty go."""
    index = line_index.update_index(docs, min_docs=10)
    cleaned = line_index.drop_common_lines(docs, index)
    return _counted(cleaned.filter(F.trim("text") != "").select(docs.columns))


@_in_short_batches
def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return shingle_join.keep_one_of_each(docs, shingle_join.similar_documents(docs))


@_in_short_batches
def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages; documents that mostly consist of them go."""
    return _counted(
        decontaminate.remove_contamination(docs, read_table(spark, folder, "benchmark"))
    )


@_in_short_batches
def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place of each piece of the remaining documents in 2,048-token sequences."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(docs, vocabulary, capacity=2048)


STAGES = [
    ("language", known_languages),
    ("common lines", without_common_lines),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``, each stored before the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
