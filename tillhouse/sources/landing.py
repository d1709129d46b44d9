"""The landing zone, where upstream systems drop text files for ingestion."""

from collections.abc import Iterable
from datetime import date
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import checkpoint
from tillhouse.sources.files import ALL_FILES_OPTIONS, Folder
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import AppendOnlyTable

_LINE_SCHEMA = "value string"


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Select each text line as `line`, along with its source file path and block offset."""
    return text_df.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
    )


class ClaimedFiles(NamedTuple):
    """A batch of files claimed for ingestion, with its load ID, run date and folder."""

    load: str
    run_date: date
    folder: Folder


class LandingZone:
    """The landing zone for one source, at `path` or inside the lake. A landed file may be a folder of part files.

    A consumer first claims files by moving them into a folder, then archives that folder with a single
    rename after the write. If a run is interrupted, the next one resumes the same claim, so no file is
    loaded twice or skipped. A file that lands later is treated as new, regardless of its name.
    """

    def __init__(self, lake: Lake, source: str, path: str | None = None):
        self.spark = lake.spark
        self.folder = (
            Folder(lake.spark, path) if path else lake.root / f"landing/{source}"
        )
        self.processed = self.folder / "processed"

    def stage(self, lines_df: DataFrame, file_name: Column) -> list[Folder]:
        """Write lines to staging files in `line_id` order and return all files pending delivery.

        Files are identified by name and content hash, and previously staged files are skipped.
        """
        staging = self.folder / "_staging"
        staging_log = AppendOnlyTable(
            self.folder / "_sent", "file string, lines bigint, content bigint"
        )
        file_lines_df = lines_df.select(file_name.alias("file"), "line_id", "line")
        fingerprint_aggs = F.count("*").alias("lines"), F.bit_xor(
            F.xxhash64("line_id", "line")
        ).alias("content")
        new_files_df = file_lines_df.groupBy("file").agg(*fingerprint_aggs)
        if batch_ids := staging_log.parts():
            new_files_df = checkpoint(
                new_files_df.join(staging_log.read(), new_files_df.columns, "left_anti")
            )
            file_lines_df = file_lines_df.join(new_files_df, "file", "left_semi")
        if not (batch_ids and new_files_df.isEmpty()):
            batch_id = f"{len(batch_ids):06}-{uuid4().hex[:8]}"
            sorted_df = file_lines_df.repartitionByRange(
                "file", "line_id"
            ).sortWithinPartitions("file", "line_id")
            sorted_df.drop("line_id").write.partitionBy("file").text(
                (staging / batch_id).path
            )
            staging_log.append(new_files_df, batch_id)
            batch_ids.append(batch_id)
        return [
            staging / path
            for path in staging.find("*/file=*")
            if path.partition("/")[0] in batch_ids
        ]

    def deliver(self, staged_files: Iterable[Folder]) -> None:
        """Move staged files into the landing zone. A file with the same name as a pending one becomes its next part."""
        for file in staged_files:
            batch_id = file.path.split("/")[-2]
            file.move_to(self.folder / file.name.removeprefix("file=") / batch_id)

    def claim(self, consumer: str, pattern: str, run_date: date) -> ClaimedFiles | None:
        """Resume the consumer's unfinished claim, or claim the matching files. Return None if there are none."""
        claims_folder = self.folder / f"_claimed/{consumer}"
        if not claims_folder.find("*/*"):
            new_claim_folder = claims_folder / f"{run_date}_{uuid4().hex[:12]}"
            for name in self.folder.find(pattern):
                (self.folder / name).move_to(new_claim_folder / name)
        load_id = next(
            (path.partition("/")[0] for path in claims_folder.find("*/*")), None
        )
        return load_id and ClaimedFiles(
            load_id,
            date.fromisoformat(load_id.partition("_")[0]),
            claims_folder / load_id,
        )

    def waiting(self, pattern: str) -> list[str]:
        """List the names of matching files that have not been archived yet, including claimed files."""
        claimed_names = (
            path.rpartition("/")[2]
            for path in self.folder.find(f"_claimed/*/*/{pattern}")
        )
        return sorted({*self.folder.find(pattern), *claimed_names})

    def lines(self, claim: ClaimedFiles) -> DataFrame:
        """Read the lines of the claimed files."""
        reader = self.spark.read.schema(_LINE_SCHEMA).option(
            "recursiveFileLookup", "true"
        )
        return _with_file_metadata(reader.text(claim.folder.path, lineSep="\n"))

    def stream(self, pattern: str) -> DataFrame:
        """Stream lines from matching files as they land. Progress is tracked by the checkpoint instead of claims."""
        reader = self.spark.readStream.schema(_LINE_SCHEMA).options(
            recursiveFileLookup="true", **ALL_FILES_OPTIONS
        )
        return _with_file_metadata(
            reader.text((self.folder / pattern).path, lineSep="\n")
        )

    def archive(self, claim: ClaimedFiles) -> None:
        """Move the claimed files to `processed`."""
        claim.folder.move_to(self.processed / claim.load)
