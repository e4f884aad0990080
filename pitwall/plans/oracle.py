"""Reference SQL kept beside the queries, for checking them with DuckDB.

Each ``sql/NAME.sql`` states what the query ``NAME`` returns, written a different way from
the Spark operators (plain band joins, ``ASOF JOIN``, correlated subqueries).  The tables
are visible to the SQL as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


TABLE_NAMES = [
    "car_telemetry", "lap_times", "weather_samples", "session_results", "radio_sessions",
    "radio_messages", "race_calendar", "social_profiles", "timing_feed", "driver_roster",
    "sentiment_lexicon", "season_laps",
]


def duckdb_over(root: str):
    """A DuckDB connection with every table of ``root`` registered as a view of its name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    base = Path(root)
    for name in TABLE_NAMES:
        path = base / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path.as_posix()}')")
    return con
