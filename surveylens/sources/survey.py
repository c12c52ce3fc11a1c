"""The survey's tables: declared schemas, split readers and the typed ingest.

The split files carry 25 columns (two identifiers, 22 answers, the label);
the feed carries the same answers plus delivery metadata.  Readers take a
folder or file path and never assume where the data lives.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveylens.sources import storage

# Column groups of the survey, in schema order.
KEYS = ["row_index", "id"]
TEXT = ["gender", "customer_type", "type_of_travel", "cabin_class"]
RATINGS = [
    "inflight_wifi_service", "departure_arrival_time_convenient", "ease_of_online_booking",
    "gate_location", "food_and_drink", "online_boarding", "seat_comfort",
    "inflight_entertainment", "on_board_service", "leg_room_service", "baggage_handling",
    "checkin_service", "inflight_service", "cleanliness",
]
NUMERICAL = ["age", "flight_distance", "departure_delay_in_minutes", "arrival_delay_in_minutes"]
LABEL = "satisfaction"
POSITIVE = "satisfied"
NEGATIVE = "neutral or dissatisfied"

_ANSWER_TYPES = [
    ("gender", T.StringType()), ("customer_type", T.StringType()), ("age", T.IntegerType()),
    ("type_of_travel", T.StringType()), ("cabin_class", T.StringType()),
    ("flight_distance", T.IntegerType()),
    *[(r, T.IntegerType()) for r in RATINGS],
    ("departure_delay_in_minutes", T.IntegerType()),
    ("arrival_delay_in_minutes", T.DoubleType()),
]
FEATURES = [name for name, _ in _ANSWER_TYPES]

SPLIT_SCHEMA = T.StructType(
    [T.StructField("row_index", T.LongType()), T.StructField("id", T.LongType())]
    + [T.StructField(n, t) for n, t in _ANSWER_TYPES]
    + [T.StructField(LABEL, T.StringType())])

FEED_SCHEMA = T.StructType(
    [T.StructField("response_id", T.LongType()), T.StructField("flight_code", T.StringType()),
     T.StructField("channel", T.StringType()), T.StructField("submitted_at", T.TimestampType()),
     T.StructField("received_at", T.TimestampType())]
    + [T.StructField(n, t) for n, t in _ANSWER_TYPES]
    + [T.StructField(LABEL, T.StringType()), T.StructField("comment", T.StringType())])

DISCRETE = TEXT + RATINGS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder by name."""
    return spark.read.parquet(table_path(folder, name))


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Fail when a declared column is missing or stored with another type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{what}: " + "; ".join(problems))


def read_split(spark: SparkSession, path: str, schema: T.StructType = SPLIT_SCHEMA) -> DataFrame:
    """Read one split file with the declared schema, failing on a schema mismatch.

    The footer schema is checked first, so a missing or retyped column fails
    the job instead of silently reading as NULL.
    """
    found = spark.read.parquet(path).schema
    check_schema(found, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_splits(spark: SparkSession, paths: dict[str, str],
                schema: T.StructType = SPLIT_SCHEMA) -> DataFrame:
    """Union the named split files, tagging each row with ``split``.

    ``paths`` maps a split name (for example 'train', 'val') to a file; the
    union keeps every stored row of every split once.
    """
    frames = [read_split(spark, p, schema).withColumn("split", F.lit(name))
              for name, p in paths.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


WHOLE = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_csv_lines(lines: DataFrame, schema: T.StructType = SPLIT_SCHEMA) -> DataFrame:
    """Lines of CSV files as ``record``, a struct of ``schema``; NULL for a broken line.

    ``lines`` has ``line`` and ``line_number``; line 1 of a file is its header and gives no row.
    A line is broken if its fields are too few or too many, or if a number isn't written in plain
    decimal or doesn't fit its type.  An empty field is NULL, but an empty text in quotes is a text.
    """
    fields = ", ".join(f"{f.name} string" for f in schema.fields)
    parsed = F.from_csv("line", f"{fields}, __broken string", {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "__broken", "escape": '"', "nullValue": "\0", "emptyValue": ""})
    # As a generator the parser runs once a line; a later filter would otherwise repeat it for every field.
    rows = lines.where(F.col("line_number") > 1).withColumn("__row", F.explode(F.array(parsed)))
    is_broken, values = F.col("__row.__broken").isNotNull(), []
    for f in schema.fields:
        text = F.col(f"__row.{f.name}")
        if not isinstance(f.dataType, T.StringType):
            text = F.when(text != "", text)
            plain = DECIMAL if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else WHOLE
            value = F.when(text.rlike(plain), text.try_cast(f.dataType))
            is_broken = is_broken | (text.isNotNull() & value.isNull())
            text = value
        values.append(text.alias(f.name))
    return rows.withColumn("record", F.when(~is_broken, F.struct(*values))).drop("__row")


def ingest_splits(spark: SparkSession, paths: dict[str, str], output: str) -> DataFrame:
    """Write the split files as one typed table with a ``split`` column.

    NaN in floating columns becomes NULL; text is kept as delivered.  The
    table is partitioned by split and overwritten, so a rerun replaces it.
    """
    df = read_splits(spark, paths)
    fixes = {f.name: F.when(F.isnan(f.name), F.lit(None)).otherwise(F.col(f.name))
             for f in SPLIT_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)}
    df = df.withColumns(fixes)
    storage.replace(df, df.write.partitionBy("split"), output)
    written = spark.read.parquet(output)
    return written.select(*SPLIT_SCHEMA.fieldNames(), "split")


def feed_stream(spark: SparkSession, path: str, schema: T.StructType = FEED_SCHEMA,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The response feed as a stream of arriving Parquet files.

    ``path`` is a folder that new files land in, or one file (read through its
    folder with a name filter).
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not storage.is_folder(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
