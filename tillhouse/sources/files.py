"""Folder operations built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

import json
import re
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import SparkSession

# By default, a file stream ignores new files whose timestamp is over a week older than the newest file's.
ALL_FILES_OPTIONS = {"maxFileAge": "36500d"}


class Folder:
    """A path in shared storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def _locate(self):
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def full_path(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, hadoop_path = self._locate()
        return fs.makeQualified(hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        fs, hadoop_path = self._locate()
        return fs.exists(hadoop_path)

    def is_folder(self) -> bool:
        """Return whether this path exists and is a folder."""
        fs, hadoop_path = self._locate()
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()

    def file_count(self) -> int:
        """Count the files in this folder and its subfolders."""
        fs, hadoop_path = self._locate()
        return fs.getContentSummary(hadoop_path).getFileCount()

    def byte_count(self) -> int:
        """Return the total size in bytes of the files in this folder and its subfolders."""
        fs, hadoop_path = self._locate()
        return fs.getContentSummary(hadoop_path).getLength()

    def create(self) -> None:
        """Create the folder and any missing parents."""
        fs, hadoop_path = self._locate()
        fs.mkdirs(hadoop_path)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        escaped_folder = Folder(
            self.spark, re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        )
        fs, hadoop_path = (escaped_folder / pattern)._locate()
        depth = pattern.count("/") + 1
        matches = (
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in matches)

    def move_to(self, target: "Folder") -> None:
        """Rename this file or folder. An existing target is never overwritten."""
        fs, source_path = self._locate()
        target_path = target._locate()[1]
        if fs.exists(target_path):
            raise FileExistsError(target.path)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(source_path, target_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def put_text(self, name: str, text: str) -> None:
        """Create a small text file atomically, so readers never see a partial write."""
        temp_file = self / f".{uuid4().hex}"
        fs, hadoop_path = temp_file._locate()
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def text(self) -> str:
        """Read a small file as text."""
        fs, hadoop_path = self._locate()
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class VersionedRecord:
    """A small metadata record, such as a table's current version. Each update is a new numbered JSON file."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def get(self) -> dict:
        """Return the latest value, or an empty dict if there is none."""
        file_names = self.folder.find("*.json")
        return json.loads((self.folder / file_names[-1]).text()) if file_names else {}

    def put(self, value: Mapping) -> None:
        """Replace the value atomically."""
        latest_version = max(
            (int(name.removesuffix(".json")) for name in self.folder.find("*.json")),
            default=-1,
        )
        self.folder.put_text(
            f"{latest_version + 1:09}.json", json.dumps(value, default=str)
        )


class ScratchFolder(Folder):
    """A uniquely named folder created by this process. Deletion is only allowed inside a scratch folder."""

    def __init__(self, parent: Folder):
        super().__init__(parent.spark, f"{parent.path}/tillhouse-{uuid4().hex}")
        self.create()

    def remove(self, subfolder: Folder) -> None:
        """Recursively delete a subfolder of this folder."""
        if not subfolder.path.startswith(f"{self.path}/") or ".." in subfolder.path[
            len(self.path) :
        ].split("/"):
            raise ValueError(f"{subfolder.path} is not inside {self.path}")
        fs, hadoop_path = subfolder._locate()
        fs.delete(hadoop_path, True)
