"""File system helpers that the DataFrame API lacks, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession

_HADOOP_PATH = "org.apache.hadoop.fs.Path"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop FileSystem and Path objects for a path."""
    hadoop_path = getattr(spark._jvm, _HADOOP_PATH)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and folders that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def find_first_data_file(spark: SparkSession, pattern: str) -> str | None:
    """Return the first data file found at or below a path or glob pattern, or None."""
    if is_file(spark, pattern):
        return pattern
    for path in glob_paths(spark, pattern):
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        files = file_system.listFiles(hadoop_path, True)
        while files.hasNext():
            file_path = files.next().getPath()
            if not file_path.getName().startswith(("_", ".")):
                return file_path.toString()
    return None


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)
