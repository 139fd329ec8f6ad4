"""A real landing folder of sensor CSV files, as arrival and line tables.

``landing_from_folder`` lists the files directly in a folder (not its
subfolders) and reads them into the two tables the ingest operators use:

* arrivals ``(file_id, dir, file_name, arrived_at, size_bytes)`` from the
  file listing (the file id is a hash of the path and modification time, so a
  corrected copy written later is a new arrival);
* lines ``(file_id, line_no, line)``: Spark's text source shares large files
  among tasks and groups small ones.  Lines are counted per piece of a file, and
  the counts of the pieces before it give each line its number in the file.

Header handling, type conversion and whole-file rejection are then exactly
those of ``flowsight.operators.ingest``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Files directly in ``folder`` (all suffixes), with size and modification time."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    rows = []
    for status in fs.listStatus(path):
        if status.isFile():
            p = status.getPath()
            rows.append((p.toString(), p.getName(), int(status.getLen()), int(status.getModificationTime())))
    listing = spark.createDataFrame(rows, "path string, file_name string, size_bytes long, mtime_ms long")
    return listing.select(
        F.xxhash64("path", "mtime_ms").alias("file_id"), F.lit("incoming").alias("dir"), "file_name",
        F.timestamp_millis("mtime_ms").alias("arrived_at"), "size_bytes", "path")


def landing_from_folder(spark: SparkSession, folder: str, suffix: str = ".csv"):
    """(arrivals, lines) for the files directly in ``folder``; lines only for ``suffix`` files."""
    listing = list_folder(spark, folder)
    arrivals = listing.drop("path")
    wanted = [r["path"] for r in listing.where(F.col("file_name").endswith(suffix)).select("path").collect()]
    if not wanted:
        return arrivals, spark.createDataFrame([], "file_id long, line_no long, line string")
    # File names are unique within one folder; the scan reports them percent-encoded
    # (a space as %20, while '+' stays literal), so decode with '+' protected.
    name = F.expr("reflect('java.net.URLDecoder', 'decode', replace(_metadata.file_name, '+', '%2B'), 'UTF-8')")
    # Row ids rise within a task, and a task reads each of its pieces from start to end.
    rows = (spark.read.text(wanted, lineSep="\n")
            .select(name.alias("file_name"), F.col("_metadata.file_block_start").alias("piece"),
                    F.monotonically_increasing_id().alias("row"), F.col("value").alias("line")))
    before = Window.partitionBy("file_name").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (rows.groupBy("file_name", "piece").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
              .withColumn("shift", F.coalesce(F.sum("n").over(before), F.lit(0)) + 1 - F.col("first"))
              .join(listing.select("file_name", "file_id"), "file_name").select("file_name", "piece", "shift", "file_id"))
    return arrivals, (rows.join(pieces, ["file_name", "piece"])
                      .select("file_id", (F.col("row") + F.col("shift")).alias("line_no"), "line"))


def lines_from_text(files: DataFrame, text: str = "value") -> DataFrame:
    """Numbered lines ``(file_id, line_no, line)`` of whole-file texts; empty files give none."""
    return (files.where(F.length(text) > 0)
            .select("file_id", F.posexplode(F.split(F.regexp_replace(text, "\n$", ""), "\n")).alias("i", "line"))
            .select("file_id", (F.col("i") + 1).cast("int").alias("line_no"), "line"))


def union_batches(batches: list[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates; missing columns are null."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out
