"""Basic file operations for any Hadoop-compatible file system available to the Spark session."""

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` fully qualified, as in Spark's file listings: absolute, with a scheme, and unescaped."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert `path` to an absolute, escaped URI."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory created by this run. Does nothing if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob, in sorted order."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def glob_as_regex(spark: SparkSession, pattern: str) -> str:
    """Convert a glob to an anchored regular expression that matches entire names."""
    return rf"(?s)\A(?:{getattr(spark._jvm, 'org.apache.hadoop.fs.GlobPattern').compile(pattern).pattern()})\z"


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    )
    return [status.getPath().getName() for status in statuses]


def last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob, or None if nothing matches."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path)
    return statuses[-1].getPath().toString() if statuses else None


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file. Fails if the path already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or directory. Fails if the destination already exists."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, destination_path = _resolve_hadoop_path(spark, destination)
    if file_system.exists(destination_path):
        raise FileExistsError(destination)
    if not file_system.rename(source_path, destination_path):
        raise OSError(f"could not move {source} to {destination}")
