"""Small-file I/O through the Hadoop FileSystem API, for any storage that Spark supports."""

from uuid import uuid4

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a glob pattern."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, pattern)
    return len(filesystem.globStatus(hadoop_path) or ())


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    )


def list_data_files(spark: SparkSession, path: str) -> dict[str, list[int]]:
    """Return the size and modification time of each file that Spark would read under `path`."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    file_stats = {}
    for status in filesystem.listStatus(hadoop_path):
        child = status.getPath()
        if child.getName().startswith(("_", ".")):
            continue
        if status.isDirectory():
            file_stats |= list_data_files(spark, child.toString())
        else:
            file_stats[child.toString()] = [
                status.getLen(),
                status.getModificationTime(),
            ]
    return file_stats


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a fully written file or directory to `new_path`, which must not already exist."""
    filesystem, source = resolve_hadoop_path(spark, path)
    _, target = resolve_hadoop_path(spark, new_path)
    filesystem.mkdirs(target.getParent())
    if filesystem.exists(target) or not filesystem.rename(source, target):
        raise FileExistsError(f"{new_path} was created by another writer")


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a new text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    filesystem, hadoop_path = resolve_hadoop_path(spark, temp_path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)
