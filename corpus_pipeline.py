"""From raw documents to packed training sequences.

Five stages: keep documents in a known language, drop lines that recur across
documents, keep one document of each group of near duplicates, mix the sources,
and pack everything into sequences of tokens.  Each stage's result is written as
Parquet and read again, so a failure repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.llm.frames import hidden
from flowsight.llm.language import fit_languages, identify_languages
from flowsight.llm.line_dedup import drop_common_lines
from flowsight.llm.mixing import mix_sources, tempered_weights
from flowsight.llm.near_dups import drop_near_duplicates
from flowsight.llm.packing import pack_documents
from flowsight.session import scratch_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those in which no language makes up half of the text.

    The languages are learned from the documents' own tags; missing tags are filled in.
    """
    name = hidden("language")
    done = identify_languages(docs, fit_languages(docs), name)
    return done.filter(F.col(f"{name}.share") >= 0.5).select(
        *[F.coalesce("lang", f"{name}.lang").alias("lang") if c == "lang" else F.col(c) for c in docs.columns])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines found in three or more documents from all but one; every document stays, if only with an empty text."""
    done = drop_common_lines(docs.select("doc_id", "text", "lang", "source"))
    return done.select("doc_id", F.col("kept_text").alias("text"), "lang", "source",
                       F.char_length("kept_text").cast("long").alias("n_chars"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents so that sources weigh as the square roots of their sizes, in random order."""
    return mix_sources(docs, tempered_weights(docs)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the documents of a folder of tables through all stages."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
