"""Replay raw tables through a streaming job, for backfills or scheduled incremental runs.

Rerunning a job on the same lake resumes from its checkpoint and processes only new data.
"""

from collections.abc import Collection
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.frames import to_struct_type, stack
from tillhouse.session import checkpoint, run_concurrently
from tillhouse.sources.files import ALL_FILES_OPTIONS, Folder
from tillhouse.sources.raw import raw_path
from tillhouse.sources.schemas import RAW_TABLES, to_ddl
from tillhouse.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3

# Arrival timestamp column of each streamed table.
ARRIVAL_TIME_COLUMNS = {
    "web_events": "received_at",
    "event_lines": "landed_at",
    "change_feed": "received_at",
    "raw_orders": "ingested_at",
}
# ID column that, together with the arrival time, uniquely identifies a row apart from exact duplicates.
_ID_COLUMNS = {
    "web_events": "event_id",
    "event_lines": "line_id",
    "change_feed": "message_id",
    "raw_orders": "order_id",
}


def _prune_schema(
    schema: StructType, paths: Collection[str], prefix: str = ""
) -> StructType:
    """Return `schema` pruned to the fields listed in `paths`, using dot notation for nested fields."""
    pruned_schema = StructType()
    for field in schema:
        path = prefix + field.name
        if path in paths:
            pruned_schema.add(field)
        elif isinstance(field.dataType, StructType) and (
            nested_schema := _prune_schema(field.dataType, paths, f"{path}.")
        ):
            pruned_schema.add(field.name, nested_schema)
    return pruned_schema


def _append_in_batches(
    folder: Folder, df: DataFrame, arrival_column: str, waves: int
) -> None:
    """Append the rows missing from `folder` in up to `waves` batches, ordered by arrival time.

    New rows are found by multiset difference rather than a timestamp watermark. This preserves
    late-arriving rows and additional duplicates, and lets a rerun complete an interrupted write.
    """
    if folder.exists():
        df = checkpoint(
            df.exceptAll(folder.spark.read.schema(df.schema).parquet(folder.path))
        )
    folder.create()
    arrival_micros = F.unix_micros(arrival_column)
    boundaries = df.agg(
        F.percentile_approx(arrival_micros, [i / waves for i in range(1, waves + 1)])
    ).first()[0]
    # Deduplicate the boundaries and leave the last range open-ended to avoid empty writes and micro-batches.
    for lower, upper in pairwise(
        [-(2**63), *sorted(set(boundaries))[:-1], 2**63 - 1] if boundaries else []
    ):
        df.filter((arrival_micros > lower) & (arrival_micros <= upper)).write.mode(
            "append"
        ).parquet(folder.path)


def _create_replay_stream(
    job: StreamJob, data_dir: str, table: str, waves: int
) -> DataFrame:
    schema = to_struct_type(to_ddl(RAW_TABLES[table]))
    folder = Folder(job.spark, raw_path(data_dir, table))
    if job.reads:
        schema = _prune_schema(
            schema, {*job.reads, ARRIVAL_TIME_COLUMNS[table], _ID_COLUMNS[table]}
        )
    if not folder.is_folder():
        source_df = job.spark.read.schema(schema).parquet(folder.path)
        folder = job.folder / f"replay/{table}"
        _append_in_batches(folder, source_df, ARRIVAL_TIME_COLUMNS[table], waves)
    reader = job.spark.readStream.schema(schema).options(**ALL_FILES_OPTIONS)
    return reader.option(
        "maxFilesPerTrigger", max(folder.file_count() // waves, 1)
    ).parquet(folder.path)


def replay(
    job: StreamJob, data_dir: str, *tables: str, waves: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Run `job` over raw tables in approximately `waves` micro-batches and return its result.

    A table stored as a directory is streamed in place, and only new files are processed. A single
    file cannot be split across micro-batches, so its new rows are first copied to the job's staging
    directory. Multiple tables are unioned into one stream, each keeping its own columns.
    """
    job.catch_up(
        stack(
            *run_concurrently(
                job.spark,
                *(
                    partial(_create_replay_stream, job, data_dir, table, waves)
                    for table in tables
                ),
            )
        )
    )
    return job.result()
