"""Structured Streaming jobs: cleaning, late-data quarantine, hourly station temperatures,
running code counts and landed-file ingest.

Each job takes a streaming DataFrame (any source: a landing folder of files, a message
queue) and output and checkpoint folders, and returns the started ``StreamingQuery``.
Progress and operator state live in the checkpoint folder, so a stopped job restarted with
the same folders resumes where it left off without losing or repeating rows. Each module
also has a reader that returns the job's current result as a batch DataFrame.
"""

from tableshape.streaming.readings import (
    clean_readings_stream,
    late_reading_quarantine_stream,
    read_stream_output,
)
from tableshape.streaming.hourly import (
    close_open_hours,
    read_hourly_temperature,
    station_hourly_temperature_stream,
)
from tableshape.streaming.diagnoses import code_counts_by_load_day_stream, read_code_counts
from tableshape.streaming.landed import landed_file_ingest_stream, read_ingested

__all__ = [
    "clean_readings_stream",
    "close_open_hours",
    "code_counts_by_load_day_stream",
    "landed_file_ingest_stream",
    "late_reading_quarantine_stream",
    "read_code_counts",
    "read_hourly_temperature",
    "read_ingested",
    "read_stream_output",
    "station_hourly_temperature_stream",
]
