"""From raw documents to token files: the stages of a training corpus, each a Spark job over what the last one kept.

Every stage takes the session, the documents and the data folder, and returns documents again; the last returns
one row per document of the token files. ``run`` writes each stage's result before the next reads it, so a lost
executor costs no more than its part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens import session
from outletlens.llm import decontamination, language_id, mixing, near_dedup, tables, token_files


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without recognisable language, fill in missing languages and correct wrong ones."""
    session.ship_package(spark)
    return language_id.with_known_language(docs, *language_id.learn_from_sound_labels(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    session.ship_package(spark)
    return near_dedup.without_near_duplicates(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.without_benchmark_items(docs, tables.read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by their source's weight, in the order of training; a document may be taken several times."""
    session.ship_package(spark)
    return mixing.curriculum(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files in the order of training and describe every document in them.

    Marks such as an end token within a text stay ordinary text. The order is that of the rows in the Parquet table that ``docs`` reads: its files are numbered by their names.
    """
    session.ship_package(spark)
    file = F.col("_metadata.file_name")
    row = F.struct(F.length(file).alias("digits"), file.alias("file"), F.col("_metadata.row_index").alias("index"))
    return token_files.token_digests(docs.select("doc_id", "text", row.alias("row")),
                                     os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER), order="row",
                                     plain_text=True)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_items", drop_benchmark_items),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = tables.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = session.cut_lineage(stage(spark, docs, sf_dir))
    return docs
