"""Remove lines that recur in many documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.llm.frames import hidden, table

_WHITE = " \t\n\x0b\x0c\r"


def _line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends, A-Z as a-z."""
    return F.translate(F.btrim(line, F.lit(_WHITE)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def drop_common_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """Drop lines whose normalised form is in at least ``min_docs`` documents, but for one document.

    Adds n_lines (before), n_dropped and kept_text to all columns of ``docs``;
    existing columns of these names are replaced.
    Lines of fewer than ``min_chars`` code points stay.  The document with the
    largest doc_id that holds a line keeps all its copies of it; the others lose
    theirs.  A null or empty text is one empty line and stays as it is.  Rows
    that repeat a doc_id count as one document.  Rows with a null doc_id belong
    to no document: their lines aren't counted, and they lose common ones.

    Only 128-bit line hashes are counted; the texts move once, when each
    document learns the positions that it loses.
    """
    lines, row_hash, dropped = hidden("lines"), hidden("row"), hidden("dropped")
    own = docs.withColumn(lines, F.split(F.coalesce("text", F.lit("")), "\n", -1)).withColumn(row_hash, F.xxhash64("text"))
    placed = (docs.select("doc_id", F.xxhash64("text").alias("row_hash"),
                          F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
              .withColumn("line", _line_key(F.col("line"))).filter(F.length("line") >= min_chars)
              .select("doc_id", "row_hash", "at", F.xxhash64("line").alias("h1"),
                      F.xxhash64(F.lit(7), "line").alias("h2")))
    common = (placed.groupBy("h1", "h2").agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper"))
              .filter(F.col("n_docs") >= min_docs).select("h1", "h2", "keeper"))
    lost = (placed.join(common, ["h1", "h2"]).filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
            .groupBy("doc_id", "row_hash").agg(F.collect_set("at").alias(dropped))
            .withColumnsRenamed({"doc_id": dropped + "_id", "row_hash": dropped + "_row"}))
    none = F.array().cast("array<int>")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.coalesce(dropped, none))
    return (own.join(lost, own["doc_id"].eqNullSafe(lost[dropped + "_id"]) & (own[row_hash] == lost[dropped + "_row"]), "left")
            .select(*[own[c] for c in docs.columns if c not in ("n_lines", "n_dropped", "kept_text")], F.size(lines).cast("long").alias("n_lines"),
                    F.size(F.coalesce(dropped, none)).cast("long").alias("n_dropped"),
                    F.array_join(F.transform(kept, lambda at: F.get(F.col(lines), at)), "\n").alias("kept_text")))


def count_dropped_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many of them recur in at least 3 documents and go, and the hash of the rest."""
    done = drop_common_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return done.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
