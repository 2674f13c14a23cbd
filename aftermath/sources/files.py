"""File utilities built on the Hadoop FileSystem API, so they work with any Spark path."""

from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def to_uri(spark: SparkSession, location: str) -> str:
    """Return a fully qualified, percent-encoded URI that other libraries can also open."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def find_first_data_file(spark: SparkSession, location: str) -> str | None:
    """Search recursively and return the name of the first file not hidden from Spark, if any."""
    fs, path = _get_filesystem_and_path(spark, location)
    entries = fs.listStatusIterator(path)
    while entries.hasNext():
        entry = entries.next()
        name = entry.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        data_file = (
            name
            if entry.isFile()
            else find_first_data_file(spark, entry.getPath().toString())
        )
        if data_file:
            return data_file
    return None


def list_subfolders(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted names of the immediate subfolders, excluding hidden ones."""
    fs, path = _get_filesystem_and_path(spark, location)
    names = [
        entry.getPath().getName()
        for entry in fs.listStatus(path)
        if entry.isDirectory()
    ]
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small UTF-8 file. An existing file is never overwritten."""
    fs, path = _get_filesystem_and_path(spark, location)
    if fs.getUri().getScheme() == "file":
        # Skip Hadoop's checksum file, which would make reads fail after a manual edit.
        fs = fs.getRawFileSystem()
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def rename_if_free(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a file or folder unless the target exists, and return whether it was renamed."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    return not fs.exists(target_path) and fs.rename(
        _hadoop_path(spark, source), target_path
    )


def _hadoop_path(spark: SparkSession, location: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = _hadoop_path(spark, location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
