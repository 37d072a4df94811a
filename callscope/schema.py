"""Schemas of the export, the typed records and the reports."""

from pyspark.sql import types as T

# Positional columns of a switch export line, in file order.
EXPORT_COLUMNS = [
    "date_", "dateTime", "wrt", "stid", "dtid", "part", "component", "aNumber",
    "a1", "a2", "a3", "a4", "a5", "bNumber", "a6", "a7", "a8", "a9",
]

# The fixed 18-column schema used to read an export.  The first two columns
# are declared non-null by the export format, but files do carry empty ones,
# so they are read as nullable and a missing day simply falls in no period.
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("date_", T.DateType(), True),
        T.StructField("dateTime", T.TimestampType(), True),
    ]
    + [T.StructField(c, T.StringType(), True) for c in EXPORT_COLUMNS[2:]]
)

# The same 18 columns, all as text: what a CSV tokenizer yields before typing.
EXPORT_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in EXPORT_COLUMNS])

# The stored message table: the 18 export columns plus the file they came from.
MESSAGE_COLUMNS = EXPORT_COLUMNS + ["export_file"]
MESSAGE_SCHEMA = T.StructType(list(EXPORT_SCHEMA.fields) + [T.StructField("export_file", T.StringType(), True)])

# A raw export line as stored in the line table.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# A call record parsed from a raw line.
TYPED_COLUMNS = ["date", "dateTime", "component", "abonentA", "abonentB"]
TYPED_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType(), True),
        T.StructField("dateTime", T.TimestampType(), True),
        T.StructField("component", T.StringType(), True),
        T.StructField("abonentA", T.LongType(), True),
        T.StructField("abonentB", T.LongType(), True),
    ]
)

# The caller activity report: one row per calling number.
REPORT_COLUMNS = [
    "aNumber", "outgoing_calls_30", "outgoing_calls_30_upd", "outgoing_calls_60_upd", "outgoing_calls_90_upd",
]
REPORT_SCHEMA = T.StructType(
    [T.StructField("aNumber", T.StringType(), True)]
    + [T.StructField(c, T.LongType(), True) for c in REPORT_COLUMNS[1:]]
)

# The delivery manifest of export files.
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("switch_id", T.LongType(), True),
        T.StructField("export_date", T.DateType(), True),
        T.StructField("delivered_at", T.TimestampType(), True),
        T.StructField("declared_lines", T.LongType(), True),
    ]
)
