"""The flow table's declared schema and helpers to apply a declared schema.

The flow table has 85 nullable columns: two integer codes, one timestamp
without zone, 76 packet, byte, timing and flag measures, and six text
columns.  The authoritative declaration is a ``target_columns`` table
(``column_name``, ``ordinal``, ``data_type``, ``is_nullable``) as a database
catalog would describe it; ``FLOW_DDL`` is the same schema as a default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

# The flow table's columns, in table order, with their Spark types.
FLOW_DDL = (
    "dst_port int, protocol int, timestamp timestamp_ntz, flow_duration bigint, tot_fwd_pkts bigint, "
    "tot_bwd_pkts bigint, totlen_fwd_pkts bigint, totlen_bwd_pkts bigint, fwd_pkt_len_max bigint, "
    "fwd_pkt_len_min bigint, fwd_pkt_len_mean double, fwd_pkt_len_std double, bwd_pkt_len_max bigint, "
    "bwd_pkt_len_min bigint, bwd_pkt_len_mean double, bwd_pkt_len_std double, flow_byts_s double, "
    "flow_pkts_s double, flow_iat_mean double, flow_iat_std double, flow_iat_max bigint, flow_iat_min bigint, "
    "fwd_iat_tot bigint, fwd_iat_mean double, fwd_iat_std double, fwd_iat_max bigint, "
    "fwd_iat_min bigint, bwd_iat_tot bigint, bwd_iat_mean double, bwd_iat_std double, bwd_iat_max bigint, "
    "bwd_iat_min bigint, fwd_psh_flags bigint, bwd_psh_flags bigint, fwd_urg_flags bigint, "
    "bwd_urg_flags bigint, fwd_header_len bigint, bwd_header_len bigint, fwd_pkts_s double, "
    "bwd_pkts_s double, pkt_len_min bigint, pkt_len_max bigint, pkt_len_mean double, pkt_len_std double, "
    "pkt_len_var double, fin_flag_cnt bigint, syn_flag_cnt bigint, rst_flag_cnt bigint, "
    "psh_flag_cnt bigint, ack_flag_cnt bigint, urg_flag_cnt bigint, cwe_flag_count bigint, "
    "ece_flag_cnt bigint, down_up_ratio double, pkt_size_avg double, fwd_seg_size_avg double, "
    "bwd_seg_size_avg double, fwd_byts_b_avg double, fwd_pkts_b_avg double, fwd_blk_rate_avg double, "
    "bwd_byts_b_avg double, bwd_pkts_b_avg double, bwd_blk_rate_avg double, subflow_fwd_pkts bigint, "
    "subflow_fwd_byts bigint, subflow_bwd_pkts bigint, subflow_bwd_byts bigint, init_fwd_win_byts bigint, "
    "init_bwd_win_byts bigint, fwd_act_data_pkts bigint, fwd_seg_size_min bigint, active_mean double, "
    "active_std double, active_max bigint, active_min bigint, idle_mean double, idle_std double, "
    "idle_max bigint, idle_min bigint, label string, source_file string, flow_id string, "
    "src_ip string, src_port string, dst_ip string"
)

_SIMPLE_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
}


def simple_schema(ddl: str) -> T.StructType:
    """Parse a flat ``name type, ...`` list of simple types without a session."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.strip().rsplit(" ", 1)
        fields.append(T.StructField(name.strip("`"), _SIMPLE_TYPES[type_name], True))
    return T.StructType(fields)


FLOW_SCHEMA: T.StructType = simple_schema(FLOW_DDL)
FLOW_COLUMNS: list[str] = FLOW_SCHEMA.fieldNames()

LABEL = "label"
TIMESTAMP = "timestamp"

# Catalog type names of a target table and the Spark types they declare.
CATALOG_TYPES = {
    "integer": "int",
    "bigint": "bigint",
    "double precision": "double",
    "text": "string",
    "timestamp without time zone": "timestamp_ntz",
}


def declared_schema(target_columns: DataFrame) -> T.StructType:
    """Build a StructType from a target_columns table (85 small rows)."""
    rows = target_columns.select("column_name", "ordinal", "data_type").orderBy("ordinal").collect()
    fields = []
    for r in rows:
        spark_type = CATALOG_TYPES.get(r["data_type"])
        if spark_type is None:
            raise ValueError(f"unsupported catalog type {r['data_type']!r} for {r['column_name']}")
        fields.append(T.StructField(r["column_name"], _SIMPLE_TYPES[spark_type], True))
    return T.StructType(fields)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: order, names and types; absent columns null."""
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def is_numeric_type(dt: T.DataType) -> bool:
    return isinstance(dt, (T.NumericType, T.BooleanType))
