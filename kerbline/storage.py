"""File and folder operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import re
from contextlib import closing

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the full paths that match a glob, or an empty list if its folder does not exist."""
    fs, hadoop_path = _locate(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file without running a Spark job."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with scheme and authority, as it appears in listings."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def ensure_empty_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` if needed and return its qualified path for tasks; raise if not empty."""
    if glob_paths(spark, f"{escape_glob(folder)}/*"):
        raise FileExistsError(f"{folder} is not empty")
    make_folder(spark, folder)
    return qualify_path(spark, folder)


class OwnedFolders:
    """Tracks the folders that a writer created during this run and may therefore delete."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: set[str] = set()

    def add(self, *folders: str) -> None:
        """Track the newly written ``folders``."""
        self._folders.update(folders)

    def move(self, folder: str, target: str) -> None:
        """Move a tracked folder to its final location and stop tracking it."""
        self._folders.remove(folder)
        fs, hadoop_path = _locate(self._spark, folder)
        if not fs.rename(hadoop_path, _locate(self._spark, target)[1]):
            raise OSError(f"Could not move {folder} to {target}")

    def remove_all_but(self, *retained_paths: str) -> None:
        """Delete all tracked folders except those that equal or contain a retained path."""
        for folder in sorted(self._folders):
            if not any(f"{path}/".startswith(f"{folder}/") for path in retained_paths):
                fs, hadoop_path = _locate(self._spark, folder)
                fs.delete(hadoop_path, True)
                self._folders.discard(folder)
