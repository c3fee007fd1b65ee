"""File utilities for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location wherever it is used."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder within a file system. The target must not already exist."""
    (fs, source), (_, target) = resolve_hadoop_path(spark, path), resolve_hadoop_path(
        spark, new_path
    )
    if fs.exists(target):
        raise FileExistsError(f"{new_path} is already there")
    if not (fs.mkdirs(target.getParent()) and fs.rename(source, target)):
        raise OSError(f"could not move {path} to {new_path}")


def visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in a folder, excluding those Spark treats as hidden. Empty if the folder is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a new small file by renaming a temporary one, so readers never see a partial write."""
    folder, _, name = path.rpartition("/")
    fs, target = resolve_hadoop_path(spark, path)
    if fs.exists(target):
        raise FileExistsError(f"{path} was already published by another writer")
    _, temp_path = resolve_hadoop_path(spark, f"{folder}/_{name}")
    stream = fs.create(temp_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, target):
        raise OSError(f"could not publish {path}")
