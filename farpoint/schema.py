"""The connection record layout shared by every job.

A record has 42 columns in capture-file order: 38 numeric measurements, three
categories and the ground-truth label.  Tables add a record id and two times.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 42 record columns in capture-file order with their Spark types.
RECORD_FIELDS: list[tuple[str, T.DataType]] = [
    ("duration", T.IntegerType()),
    ("protocol_type", T.StringType()),
    ("service", T.StringType()),
    ("flag", T.StringType()),
    ("src_bytes", T.IntegerType()),
    ("dst_bytes", T.IntegerType()),
    ("land", T.IntegerType()),
    ("wrong_fragment", T.IntegerType()),
    ("urgent", T.IntegerType()),
    ("hot", T.IntegerType()),
    ("num_failed_logins", T.IntegerType()),
    ("logged_in", T.IntegerType()),
    ("num_compromised", T.IntegerType()),
    ("root_shell", T.IntegerType()),
    ("su_attempted", T.IntegerType()),
    ("num_root", T.IntegerType()),
    ("num_file_creations", T.IntegerType()),
    ("num_shells", T.IntegerType()),
    ("num_access_files", T.IntegerType()),
    ("num_outbound_cmds", T.IntegerType()),
    ("is_host_login", T.IntegerType()),
    ("is_guest_login", T.IntegerType()),
    ("count", T.IntegerType()),
    ("srv_count", T.IntegerType()),
    ("serror_rate", T.DoubleType()),
    ("srv_serror_rate", T.DoubleType()),
    ("rerror_rate", T.DoubleType()),
    ("srv_rerror_rate", T.DoubleType()),
    ("same_srv_rate", T.DoubleType()),
    ("diff_srv_rate", T.DoubleType()),
    ("srv_diff_host_rate", T.DoubleType()),
    ("dst_host_count", T.IntegerType()),
    ("dst_host_srv_count", T.IntegerType()),
    ("dst_host_same_srv_rate", T.DoubleType()),
    ("dst_host_diff_srv_rate", T.DoubleType()),
    ("dst_host_same_src_port_rate", T.DoubleType()),
    ("dst_host_srv_diff_host_rate", T.DoubleType()),
    ("dst_host_serror_rate", T.DoubleType()),
    ("dst_host_srv_serror_rate", T.DoubleType()),
    ("dst_host_rerror_rate", T.DoubleType()),
    ("dst_host_srv_rerror_rate", T.DoubleType()),
    ("label", T.StringType()),
]

RECORD_COLUMNS: list[str] = [name for name, _ in RECORD_FIELDS]
CATEGORICAL_COLUMNS: list[str] = ["protocol_type", "service", "flag"]
LABEL_COLUMN = "label"
NUMERIC_COLUMNS: list[str] = [
    name for name, _ in RECORD_FIELDS if name not in CATEGORICAL_COLUMNS and name != LABEL_COLUMN
]
INT_COLUMNS: list[str] = [n for n, t in RECORD_FIELDS if isinstance(t, T.IntegerType)]
DOUBLE_COLUMNS: list[str] = [n for n, t in RECORD_FIELDS if isinstance(t, T.DoubleType)]
STRING_COLUMNS: list[str] = [n for n, t in RECORD_FIELDS if isinstance(t, T.StringType)]

RECORD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RECORD_FIELDS])

# A stored connection table: record id, the 42 record columns, event and arrival time.
TABLE_SCHEMA = T.StructType(
    [T.StructField("conn_id", T.LongType(), True)]
    + list(RECORD_SCHEMA.fields)
    + [T.StructField("start_ts", T.TimestampType(), True), T.StructField("recv_ts", T.TimestampType(), True)]
)
TABLE_COLUMNS: list[str] = [f.name for f in TABLE_SCHEMA.fields]


def check_record_columns(df, columns=RECORD_FIELDS) -> None:
    """Raise ValueError when a record column is missing or has another type."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    missing = [name for name, _ in columns if name not in fields]
    wrong = [
        f"{name}: {fields[name].simpleString()} instead of {dtype.simpleString()}"
        for name, dtype in columns
        if name in fields and fields[name] != dtype
    ]
    if missing or wrong:
        raise ValueError(f"bad connection table: missing {missing}, wrong types {wrong}")
