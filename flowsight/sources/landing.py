"""The sensor landing area: files that arrived and the text of their lines.

A landing area is described by two tables:

* arrivals ``(file_id, dir, file_name, arrived_at, size_bytes)``: one row per
  file that appeared; a corrected copy of a name arrives under a new id;
* lines ``(file_id, line_no, line)``: the text of each file, line 1 being the
  header, comma-separated without quoting.

Headers differ from file to file (order, case, padding, extra and repeated
names), so a single positional CSV scan would misalign columns.  Instead each
file's header is cleaned and mapped onto the target schema by name, and each
data line is converted through its own file's mapping.  Everything is
expressed as DataFrame operations: one small table of per-file mappings, and
narrow per-line projections that fuse into one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F, types as T

from flowsight.functions.names import clean_column_name
from flowsight.functions.timestamps import PARSE_TIMESTAMP_SQL_EXPR, parse_flow_timestamp_sql

LANDING_DIR = "incoming"
CSV_SUFFIX = ".csv"



def eligible_arrivals(arrivals: DataFrame, folder: str = LANDING_DIR,
                      suffix: str = CSV_SUFFIX) -> DataFrame:
    """Arrivals directly in ``folder`` whose name ends in ``suffix`` (case-sensitive)."""
    return arrivals.where((F.col("dir") == folder) & F.col("file_name").endswith(suffix))


def latest_per_name(arrivals: DataFrame) -> DataFrame:
    """The latest arrival of each file name: greatest arrived_at, then file_id."""
    w = Window.partitionBy("file_name").orderBy(F.desc("arrived_at"), F.desc("file_id"))
    return arrivals.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def split_line(line: str = "line") -> F.Column:
    """Fields of a line: one trailing carriage return dropped, split at every comma."""
    return F.split(F.regexp_replace(F.col(line), r"\r\z", ""), ",", -1)


def header_fields(lines: DataFrame) -> DataFrame:
    """One row per header field: file_id, position (1-based), raw_name, column_name."""
    header = lines.where(F.col("line_no") == 1).select("file_id", split_line().alias("f"))
    return header.select("file_id", F.posexplode("f").alias("p", "raw_name")).select(
        "file_id", (F.col("p") + 1).cast("int").alias("position"), "raw_name",
        clean_column_name("raw_name").alias("column_name"))


def catalog_of(target_columns: DataFrame) -> list[tuple[str, int]]:
    """The declared (column_name, ordinal) pairs: one small row per target column."""
    return [(r["column_name"], r["ordinal"]) for r in
            target_columns.select("column_name", "ordinal").orderBy("ordinal").collect()]


def column_positions(lines: DataFrame, target_columns: DataFrame | None,
                     source_column: str = "source_file", catalog=None) -> DataFrame:
    """Per file and target column: the first header position naming it, or null.

    ``source_column`` never maps: its value comes from the file name.
    """
    fields = header_fields(lines)
    first = fields.groupBy("file_id", "column_name").agg(F.min("position").alias("position"))
    # Each header line is expanded into one row per declared column.
    declared = [{"column_name": n, "ordinal": o} for n, o in (catalog or catalog_of(target_columns))]
    catalog = F.array(*[F.struct(F.lit(r["column_name"]).alias("column_name"),
                                 F.lit(r["ordinal"]).alias("ordinal")) for r in declared])
    cells = (lines.where(F.col("line_no") == 1).select("file_id", F.explode(catalog).alias("c"))
             .select("file_id", "c.column_name", "c.ordinal"))
    return (cells.join(first.where(F.col("column_name") != source_column),
                       ["file_id", "column_name"], "left")
            .select("file_id", "column_name", F.col("ordinal").cast("int").alias("ordinal"),
                    F.col("position").cast("int").alias("position")))


#: Files whose mappings are sent to every task: under 1 kB each.
FEW_FILES = 20_000


def _beside(arrivals: DataFrame):
    """How to join lines with a table of one row for each arrival: its lines stay where they are unless there are many arrivals.

    One file can hold most lines, so dealing them out by file would fill one task.
    """
    return F.broadcast if arrivals.count() <= FEW_FILES else lambda files: files


def _mapping_arrays(positions: DataFrame, schema: T.StructType) -> DataFrame:
    """One row per file: header width and an array of positions in schema order."""
    order = {name: i for i, name in enumerate(schema.fieldNames())}
    idx = F.create_map(*[x for name, i in order.items() for x in (F.lit(name), F.lit(i))])
    per_file = positions.select("file_id", F.element_at(idx, F.col("column_name")).alias("i"), "position")
    return per_file.groupBy("file_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("i", "position"))),
                    lambda s: s["position"]).alias("pos"))


_INT_SQL = "^[+-]?[0-9]+$"
_DOUBLE_SQL = "^([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|[+-]?Infinity|NaN)$"
_NUMBERS = (T.IntegerType, T.LongType, T.DoubleType)


def _convert_sql(t: str, dt: T.DataType) -> str:
    """Typed value of one text field, as SQL text.

    Empty or missing fields are null; integers and doubles must match their
    shape exactly (doubles also accept Infinity and NaN) and fit the type, or
    are null too, like timestamps that do not parse; text is unchanged.
    """
    if isinstance(dt, _NUMBERS):
        name = {T.IntegerType: "INT", T.LongType: "BIGINT", T.DoubleType: "DOUBLE"}[type(dt)]
        shape = _DOUBLE_SQL if isinstance(dt, T.DoubleType) else _INT_SQL
        return f"CASE WHEN {t} RLIKE '{shape}' THEN try_cast({t} AS {name}) END"
    if isinstance(dt, T.TimestampNTZType):
        return f"CASE WHEN {t} <> '' THEN {parse_flow_timestamp_sql(t)} END"
    return f"nullif({t}, '')"


def convert_lines(arrivals: DataFrame, lines: DataFrame, target_columns: DataFrame,
                  schema: T.StructType, source_column: str = "source_file", catalog=None) -> DataFrame:
    """Convert every data line of the given arrivals into a typed flow row.

    Returns the schema's columns plus ``file_id``, ``line_no`` and ``__bad``
    (a field failed to convert or the line has more fields than the header).
    """
    beside = _beside(arrivals)
    positions = column_positions(lines.join(beside(arrivals.select("file_id")), "file_id", "left_semi"),
                                 target_columns, source_column, catalog)
    mapping = _mapping_arrays(positions, schema)
    width = (lines.where(F.col("line_no") == 1)
             .select("file_id", F.size(split_line()).alias("width")))
    meta = (arrivals.select("file_id", F.col("file_name").alias("__name"))
            .join(mapping, "file_id").join(width, "file_id"))
    data = (lines.where(F.col("line_no") >= 2)
            .join(beside(meta), "file_id")
            .select("file_id", "line_no", "__name", "pos", "width", split_line().alias("f")))
    texts = data.selectExpr("file_id", "line_no", "__name", "size(f) > width AS __wide", *[
        f"try_element_at(f, element_at(pos, {i + 1})) AS `__t{i}`" for i in range(len(schema.fields))])
    # Values come first and failures are read off them: with both in one projection, the
    # code that Spark generates is too large to compile and runs many times slower.
    values = [f"CAST(__name AS STRING) AS `{f.name}`" if f.name == source_column
              else f"{_convert_sql(f'`__t{i}`', f.dataType)} AS `{f.name}`" for i, f in enumerate(schema.fields)]
    numbers = [(i, f.name) for i, f in enumerate(schema.fields) if isinstance(f.dataType, _NUMBERS) and f.name != source_column]
    typed = texts.selectExpr("file_id", "line_no", "__wide", *values, *[f"`__t{i}`" for i, _ in numbers])
    bads = ["__wide", *[f"(`__t{i}` <> '' AND `{name}` IS NULL)" for i, name in numbers]]
    return typed.selectExpr("file_id", "line_no", *[f"`{name}`" for name in schema.fieldNames()],
                            f"coalesce({' OR '.join(bads)}, false) AS __bad")


def arrival_status(arrivals: DataFrame, lines: DataFrame, converted: DataFrame) -> DataFrame:
    """Per arrival: status 'loaded' or 'skipped', rows loaded and the reason if skipped.

    An arrival is skipped whole when it has no lines, when a data line has more
    fields than the header, or when any field fails to convert.
    """
    n_lines = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"))
    checks = converted.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_data"), F.max(F.col("__bad").cast("int")).alias("bad"))
    s = arrivals.join(n_lines, "file_id", "left").join(checks, "file_id", "left")
    error = (F.when(F.coalesce("n_lines", F.lit(0)) == 0, F.lit("empty file"))
             .when(F.coalesce("bad", F.lit(0)) == 1,
                   F.lit("a data line has more fields than the header or a value does not convert")))
    return s.select(
        "file_id", F.col("file_name").alias("source_file"), "arrived_at",
        F.when(error.isNull(), F.lit("loaded")).otherwise(F.lit("skipped")).alias("status"),
        F.when(error.isNull(), F.coalesce("n_data", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("n_rows"),
        error.alias("error"))


def accepted_rows(converted: DataFrame, status: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows of loaded arrivals only, in the schema's columns."""
    loaded = status.where(F.col("status") == "loaded").select("file_id")
    return converted.join(_beside(loaded)(loaded), "file_id", "left_semi").select(*schema.fieldNames())


def timestamp_texts(arrivals: DataFrame, lines: DataFrame, column: str = "timestamp") -> DataFrame:
    """The raw timestamp text of every data line of files with a timestamp header."""
    fields = header_fields(lines.join(arrivals.select("file_id"), "file_id", "left_semi"))
    ts_pos = (fields.where(F.col("column_name") == column)
              .groupBy("file_id").agg(F.min("position").alias("p")))
    data = lines.where(F.col("line_no") >= 2).join(ts_pos, "file_id")
    raw = F.try_element_at(split_line(), F.col("p"))
    return data.select("file_id", F.col("line_no").cast("int").alias("line_no"), raw.alias("raw"))


# Reference SQL over views named landing_files, landing_lines and target_columns.

LIST_LANDING_CSV_SQL = """
SELECT file_name, file_id, CAST(arrived_at AS TIMESTAMPTZ) AS arrived_at, size_bytes
FROM landing_files
WHERE dir = 'incoming' AND suffix(file_name, '.csv')
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY arrived_at DESC, file_id DESC) = 1
"""

_CLEAN = r"""trim(regexp_replace(regexp_replace(lower(regexp_replace(raw_name,
    '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g')), '[^a-z0-9_]', '_', 'g'), '_+', '_', 'g'), '_')"""

CLEAN_COLUMNS_SQL = f"""
WITH h AS (
  SELECT l.file_id, string_split(regexp_replace(l.line, '\\r$', ''), ',') AS f
  FROM landing_lines l JOIN landing_files a USING (file_id)
  WHERE a.dir = 'incoming' AND suffix(a.file_name, '.csv') AND l.line_no = 1
), e AS (
  SELECT file_id, CAST(generate_subscripts(f, 1) AS INTEGER) AS position, unnest(f) AS raw_name FROM h
)
SELECT file_id, position, raw_name, {_CLEAN} AS column_name FROM e
"""

CONFORM_TO_SCHEMA_SQL = f"""
WITH fields AS ({CLEAN_COLUMNS_SQL}),
first AS (SELECT file_id, column_name, min(position) AS position FROM fields GROUP BY ALL),
files AS (SELECT DISTINCT file_id FROM fields)
SELECT files.file_id, t.column_name, CAST(t.ordinal AS INTEGER) AS ordinal,
       CAST(CASE WHEN t.column_name = 'source_file' THEN NULL ELSE first.position END AS INTEGER) AS position
FROM files CROSS JOIN target_columns t
LEFT JOIN first ON first.file_id = files.file_id AND first.column_name = t.column_name
"""

PARSE_TIMESTAMP_SQL = r"""
WITH h AS (
  SELECT l.file_id, string_split(regexp_replace(l.line, '\r$', ''), ',') AS f
  FROM landing_lines l JOIN landing_files a USING (file_id)
  WHERE a.dir = 'incoming' AND suffix(a.file_name, '.csv') AND l.line_no = 1
), fields AS (
  SELECT file_id, CAST(generate_subscripts(f, 1) AS INTEGER) AS position,
         trim(regexp_replace(regexp_replace(lower(regexp_replace(unnest(f),
           '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g')), '[^a-z0-9_]', '_', 'g'), '_+', '_', 'g'), '_') AS col
  FROM h
), p AS (
  SELECT file_id, min(position) AS p FROM fields WHERE col = 'timestamp' GROUP BY file_id
), d AS (
  SELECT l.file_id, CAST(l.line_no AS INTEGER) AS line_no,
         string_split(regexp_replace(l.line, '\r$', ''), ',') AS f, p.p
  FROM landing_lines l JOIN p USING (file_id) WHERE l.line_no >= 2
), r AS (
  SELECT file_id, line_no, CASE WHEN p <= len(f) THEN f[p] END AS raw FROM d
)
SELECT file_id, line_no, raw, """ + PARSE_TIMESTAMP_SQL_EXPR + """ AS ts FROM r
"""
