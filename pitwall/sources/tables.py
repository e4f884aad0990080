"""Scans of the racing tables.

Each table is read from ``{root}/{name}.parquet``.  Parquet written by other tools often
stores integers as ``bigint`` or ``double``, so every scan casts to the declared type after
reading; Catalyst still prunes columns and pushes filters into the Parquet scan.  Floating
NaN becomes SQL NULL at the scan so that sorts and aggregates never see it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.session import ensure_worker_imports

# Declared column types of each input table (all columns nullable).
SCHEMAS: dict[str, str] = {
    "car_telemetry": (
        "seq bigint, race_year int, race_location string, session_type string, driver_code string, "
        "SessionTime bigint, X double, Y double, Z double, Speed double, RPM double, nGear int, "
        "DRS int, Brake boolean"
    ),
    "lap_times": (
        "received_seq bigint, race_year int, race_location string, session_type string, Driver string, "
        "DriverNumber string, LapNumber double, LapStartTime bigint, LapTime bigint, Sector1Time bigint, "
        "Sector2Time bigint, Sector3Time bigint, Sector1SessionTime bigint, Sector2SessionTime bigint, "
        "Sector3SessionTime bigint, PitInTime bigint, PitOutTime bigint, Position double, Stint double, "
        "TyreLife double, Compound string, Team string, TrackStatus string, FreshTyre boolean, "
        "IsPersonalBest boolean, Deleted boolean, DeletedReason string, IsAccurate boolean, "
        "LapStartDate timestamp, SpeedI1 double, SpeedI2 double, SpeedFL double, SpeedST double"
    ),
    "weather_samples": (
        "race_year int, race_location string, session_type string, Time bigint, AirTemp double, "
        "Humidity double, Pressure double, TrackTemp double, WindSpeed double, WindDirection int, "
        "Rainfall boolean"
    ),
    "session_results": (
        "received_seq bigint, race_year int, race_location string, session_type string, "
        "DriverNumber string, Abbreviation string, FullName string, TeamName string, "
        "ClassifiedPosition string, Status string, GridPosition double, Position double, Points double, "
        "Q1 bigint, Q2 bigint, Q3 bigint, Time bigint"
    ),
    "radio_sessions": (
        "session_key bigint, meeting_key bigint, session_type string, session_name string, "
        "date_start string, year int, location string"
    ),
    "radio_messages": (
        "session_key bigint, meeting_key bigint, driver_number int, date string, recording_url string, "
        "transcript string"
    ),
    "race_calendar": "race_year int, race_location string, race_date date",
    "social_profiles": (
        "fullName string, "
        "latestPosts array<struct<timestamp:string,caption:string,likesCount:bigint>>"
    ),
    "timing_feed": (
        "feed_file string, line_no bigint, race_year int, race_location string, session_type string, "
        "line string"
    ),
    "driver_roster": (
        "driver_code string, full_name string, aliases array<string>, driver_number int, "
        "team_name string, ordinal int"
    ),
    "sentiment_lexicon": "token string, kind string, weight double",
}


def schema_of(name: str) -> T.StructType:
    return T.StructType.fromDDL(SCHEMAS[name])


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL; other values pass."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast a frame to the declared schema of ``name``; absent columns become typed NULLs."""
    schema = schema_of(name)
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(field.name)
            if field.dataType != df.schema[field.name].dataType:
                c = c.cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        if isinstance(field.dataType, T.DoubleType):
            c = nan_to_null(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, like: str | None = None) -> DataFrame:
    """Scan one table of the racing data set with its declared types, or those of table ``like``."""
    ensure_worker_imports(spark)
    return conform(spark.read.parquet(table_path(root, name)), like or name)


def read_season(spark: SparkSession, root: str) -> list[DataFrame]:
    """Telemetry, laps, weather and calendar of a season of short races."""
    names = {"season_telemetry": "car_telemetry", "season_laps": "lap_times",
             "season_weather": "weather_samples", "season_calendar": "race_calendar"}
    return [read_table(spark, root, name, like) for name, like in names.items()]


# A bronze file path: {year}/{location}/{session}/{DRV}/{DRV}_{table}.parquet, or the
# race's weather.parquet one level up.
_BRONZE_PATH = r"/(\d{4})/([^/]+)/([^/]+)/(?:([A-Za-z0-9]+)/[A-Za-z0-9]+_[a-z_]+|weather)\.parquet$"


def scan_bronze(spark: SparkSession, root: str, table: str, schema: str | None = None) -> DataFrame:
    """Read one table of a path-keyed bronze layout, with the path keys as columns.

    Per-driver tables live at ``{year}/{location}/{session}/{DRV}/{DRV}_{table}.parquet``
    and weather at ``{year}/{location}/{session}/weather.parquet``.  The keys are taken
    from each row's file path (decoded, so escaped characters in names survive), which
    keeps the read one parallel scan whatever the number of files.
    """
    ensure_worker_imports(spark)
    base = root.rstrip("/")
    pattern = f"{base}/*/*/*/weather.parquet" if table == "weather" else f"{base}/*/*/*/*/*_{table}.parquet"
    reader = spark.read.schema(schema) if schema else spark.read
    df = reader.parquet(pattern)
    path = F.url_decode(F.col("_metadata.file_path"))
    keys = {
        "race_year": F.regexp_extract(path, _BRONZE_PATH, 1).cast("int"),
        "race_location": F.regexp_extract(path, _BRONZE_PATH, 2),
        "session_type": F.regexp_extract(path, _BRONZE_PATH, 3),
    }
    if table != "weather":
        keys["driver_code"] = F.regexp_extract(path, _BRONZE_PATH, 4)
    return df.withColumns(keys)


def scan_layer(spark: SparkSession, path: str, schema: str | T.StructType | None = None) -> DataFrame:
    """Read a stored layer (silver by race, gold by driver, radio, scores) with its partition columns.

    With a ``schema`` no file is opened to find the columns, so one damaged file cannot stop the
    races it does not belong to, and a layer that was never written is empty.
    """
    ensure_worker_imports(spark)
    reader = spark.read.option("basePath", path.rstrip("/"))
    if schema is None:
        return reader.parquet(path)
    try:
        return reader.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def scan_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read whole-document JSON files (transcripts, profiles, score reports) with a declared schema."""
    ensure_worker_imports(spark)
    return spark.read.schema(schema).option("multiLine", True).json(path)


def union_frames(frames: list[DataFrame]) -> DataFrame:
    """Bag union by column name; columns absent from a frame become NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
