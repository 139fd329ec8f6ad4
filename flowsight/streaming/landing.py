"""Continuous ingest of landed files with Structured Streaming.

The stream's input is a streaming DataFrame of arrival records
``(file_id, dir, file_name, arrived_at, size_bytes)``, for example a file
source over a folder where each arrival drops one small JSON record; the
text of each file is looked up in a lines table ``(file_id, line_no, line)``.
Each micro-batch is handled by ``foreachBatch``:

1. eligible arrivals (CSV files directly in the landing folder) are
   converted and validated exactly as the batch ingest does;
2. arrivals are ordered by (arrived_at, file_id); the event-time watermark an
   arrival sees is the greatest timestamp among rows of all earlier accepted
   arrivals: earlier batches' maxima come from the status table, earlier
   arrivals of the same batch from a running max over the batch's arrivals
   (one small row each);
3. rows more than ``late_after_hours`` behind their watermark are set aside
   in a quarantine table; the other timed rows feed hourly counts.

Every output of a batch is written to partitions keyed by the batch id with
dynamic partition overwrite.  Spark's checkpoint commits a batch after
``foreachBatch`` returns, and a batch that is replayed after a failure
rewrites exactly the same partitions, so no arrival is lost or counted twice
across stops and restarts.  Final results are small aggregations over the
per-batch partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from flowsight.functions.labels import ATTACK, NEGATIVE, attack_flag, normalized_label
from flowsight.schema import declared_schema
from flowsight.sources import landing
from flowsight.sources.csv_dir import lines_from_text
from flowsight.session import reliable

ARRIVAL_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("dir", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
])


#: Most arrival records in a micro-batch.  A batch takes seconds however small it is, so
#: a backlog is worked off in few batches; their size doesn't change the results.
FILES_PER_BATCH = 1000


def arrival_stream(spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A stream of arrival records from JSON files dropped into ``folder``."""
    return (spark.readStream.schema(ARRIVAL_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .json(folder))


def folder_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Landed CSV files as a stream: one arrival record per new file, with its text.

    Uses Spark's file source over the landing folder (not its subfolders);
    the file id is a hash of path and modification time.  A file with no bytes
    yields no record, so this source cannot report empty files; feed arrival
    records (``arrival_stream``) when those must be reported too.
    """
    name = F.expr("reflect('java.net.URLDecoder', 'decode', replace(_metadata.file_name, '+', '%2B'), 'UTF-8')")
    return (spark.readStream.format("text").option("wholetext", True)
            .option("maxFilesPerTrigger", files_per_batch).load(folder)
            .select(F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.file_modification_time"))
                    .alias("file_id"), F.lit("incoming").alias("dir"), name.alias("file_name"),
                    F.col("_metadata.file_modification_time").alias("arrived_at"),
                    F.col("_metadata.file_size").alias("size_bytes"), F.col("value").alias("content")))


def _paths(state: str) -> dict[str, str]:
    return {name: f"{state.rstrip('/')}/{name}"
            for name in ("rows", "status", "late", "hourly", "classes", "_checkpoint")}


def _write_partition(df: DataFrame, path: str, column: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


class LandingBatchWriter:
    """The ``foreachBatch`` body: convert, validate, quarantine and count one batch."""

    def __init__(self, lines: DataFrame | None, target_columns: DataFrame, state: str,
                 late_after_hours: int = 48, negative: str = NEGATIVE, positive: str = ATTACK):
        self.lines = lines
        self.target = target_columns
        self.schema = declared_schema(target_columns)
        self.catalog = landing.catalog_of(target_columns)
        self.paths = _paths(state)
        self.late_after_hours = late_after_hours
        self.negative, self.positive = negative, positive

    def _prior_watermark(self, spark: SparkSession, batch_id: int):
        path = self.paths["status"]
        if not _exists(spark, path):
            return None
        prior = spark.read.parquet(path).where(F.col("batch_id") < batch_id)
        return prior.agg(F.max("max_ts")).first()[0]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # A batch holds a bounded number of arrival records (at most the files per
        # trigger), so they are collected once and reused as a local table;
        # reading only their lines lets the file ids push down to the lines scan.
        eligible = landing.eligible_arrivals(batch)
        records = eligible.select(*ARRIVAL_SCHEMA.fieldNames()).collect()
        arrivals = spark.createDataFrame(records, ARRIVAL_SCHEMA)
        ids = [r["file_id"] for r in records]
        if "content" in batch.columns:
            # Records from ``folder_stream`` carry their file's text.
            lines = reliable(lines_from_text(eligible.select("file_id", "content"), "content"))
        else:
            lines = self.lines.where(F.col("file_id").isin(ids))
        # Converting the lines is most of the work, so the result is stored before files are judged by it.
        schema = self.schema
        converted = reliable(landing.convert_lines(arrivals, lines, self.target, schema, catalog=self.catalog))
        status = reliable(landing.arrival_status(arrivals, lines, converted))
        loaded = status.where(F.col("status") == "loaded").select("file_id")
        accepted = converted.join(F.broadcast(loaded), "file_id", "left_semi").drop("__bad")
        # Event-time watermark seen by each arrival of this batch.
        maxima = accepted.groupBy("file_id").agg(F.max("timestamp").alias("max_ts"))
        ordered = status.join(maxima, "file_id", "left")
        prior = self._prior_watermark(spark, batch_id)
        before = Window.orderBy("arrived_at", "file_id").rowsBetween(Window.unboundedPreceding, -1)
        prior_col = (F.lit(prior.isoformat(sep=" ")) if prior is not None else F.lit(None)).cast("timestamp_ntz")
        ordered = ordered.withColumn("watermark", F.greatest(F.max("max_ts").over(before), prior_col))
        wm = ordered.select("file_id", "watermark")
        rows = accepted.join(F.broadcast(wm), "file_id")
        is_late = (F.col("timestamp").isNotNull() & F.col("watermark").isNotNull()
                   & (F.col("timestamp") < F.expr(f"watermark - INTERVAL {self.late_after_hours} HOURS")))
        rows = rows.withColumn("__late", F.coalesce(is_late, F.lit(False)))
        b = F.lit(batch_id).cast("long").alias("batch_id")

        # Rows of an arrival come together, or each task would write a file for every arrival; large ones are split.
        stored = rows.select(*schema.fieldNames(), F.col("file_id").alias("arrival_id"))
        _write_partition(stored.hint("rebalance", F.col("arrival_id")), self.paths["rows"], "arrival_id")
        _write_partition(rows.where("__late").select(
            "file_id", F.col("line_no").cast("int").alias("line_no"), F.col("timestamp").alias("ts"),
            "watermark", b), self.paths["late"], "batch_id")
        counted = rows.where(~F.col("__late") & F.col("timestamp").isNotNull())
        _write_partition(counted.groupBy(F.window("timestamp", "1 hour").start.alias("bucket")).agg(
            F.count(F.lit(1)).alias("flows"), F.sum(attack_flag("label")).alias("attacks")).select("*", b),
            self.paths["hourly"], "batch_id")
        _write_partition(rows.groupBy(normalized_label("label", self.negative, self.positive).alias("label"))
                         .agg(F.count(F.lit(1)).alias("n")).select("*", b), self.paths["classes"], "batch_id")
        # The status partition goes last: it is what later batches read.
        _write_partition(ordered.select("file_id", "source_file", "status", "n_rows", "arrived_at",
                                        "max_ts", b), self.paths["status"], "batch_id")


def start(spark: SparkSession, arrivals: DataFrame, lines: DataFrame | None, target_columns: DataFrame,
          state: str, late_after_hours: int = 48, available_now: bool = True) -> StreamingQuery:
    """Start the landing stream; ``available_now`` processes what has landed, then stops.

    ``lines`` is the table of file lines for arrival records; it may be None
    when the records come from ``folder_stream`` and carry their text.
    """
    writer = LandingBatchWriter(lines, target_columns, state, late_after_hours)
    stream = arrivals.writeStream.foreachBatch(writer).option("checkpointLocation", _paths(state)["_checkpoint"])
    stream = stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime="30 seconds")
    return stream.start()


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if _exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


def arrival_status(spark: SparkSession, state: str) -> DataFrame:
    """One row per processed arrival: file_id, source_file, status, n_rows."""
    return _read(spark, _paths(state)["status"],
                 "file_id long, source_file string, status string, n_rows long, batch_id long") \
        .select("file_id", "source_file", "status", "n_rows")


def hourly_counts(spark: SparkSession, state: str) -> DataFrame:
    """Hourly flows and attacks over all processed arrivals, late rows excluded."""
    return (_read(spark, _paths(state)["hourly"],
                  "bucket timestamp_ntz, flows long, attacks long, batch_id long")
            .groupBy("bucket").agg(F.sum("flows").cast("bigint").alias("flows"),
                                   F.sum("attacks").cast("bigint").alias("attacks")))


def quarantined(spark: SparkSession, state: str) -> DataFrame:
    """Rows set aside as late: file_id, line_no, ts and the watermark they missed."""
    return _read(spark, _paths(state)["late"],
                 "file_id long, line_no int, ts timestamp_ntz, watermark timestamp_ntz, batch_id long") \
        .select("file_id", "line_no", "ts", "watermark")


def class_counts(spark: SparkSession, state: str) -> DataFrame:
    """Running flow counts per normalised class over all accepted arrivals."""
    return (_read(spark, _paths(state)["classes"], "label string, n long, batch_id long")
            .groupBy("label").agg(F.sum("n").cast("bigint").alias("n")))


def flow_rows(spark: SparkSession, state: str) -> DataFrame:
    """The flow table the stream has built (partitioned by arrival)."""
    return spark.read.parquet(_paths(state)["rows"])
