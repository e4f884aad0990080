"""pitwall: motorsport analytics as composable Spark DataFrame jobs.

Car telemetry, laps and weather become time-aligned tables with running positions
and neighbouring cars; team-radio transcripts are classified by keyword rules; social
posts are scored; features feed MLlib position models; live timing is published with
Structured Streaming.  Every operator is a ``DataFrame -> DataFrame`` function that
runs over all races and drivers at once.
"""

RACE_KEYS = ["race_year", "race_location", "session_type"]

__all__ = ["RACE_KEYS"]
