"""Read and write folders of transaction documents, with one document per file."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql.functions import col, create_map, length, lit, substring_index
from pyspark.sql.streaming import DataStreamReader

from tillworks.schemas import UPLOADED_FILE_SCHEMA
from tillworks.sources.storage import Location
from tillworks.sources.topics import MAX_BATCH_BYTES, as_messages, file_stream_reader

# Spark's file sources skip names with a leading underscore, and cannot open those with a colon.
SPARK_IGNORED_GLOB = "{_*,*:*}.json"


def is_document_file() -> Column:
    """Return true for a non-empty, non-hidden file with a lowercase ``.json`` extension."""
    name = col("file_name")
    return name.endswith(".json") & ~name.startswith(".") & (length("file_bytes") > 0)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's document files as ``file_name``, ``modified_time`` and ``file_bytes``."""
    files = _scan_documents(spark.read, folder)
    ignored_files = read_ignored_documents(spark, folder)
    return files if ignored_files is None else files.unionByName(ignored_files)


def stream_documents(
    spark: SparkSession, folder: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream documents moved into a folder, except those handled by ``read_ignored_documents``."""
    return _scan_documents(file_stream_reader(spark, max_batch_bytes), folder)


def read_ignored_documents(
    spark: SparkSession, folder: str, seen_files: DataFrame | None = None
) -> DataFrame | None:
    """Read the documents that Spark's file sources skip, or return None if no such names exist.

    Files whose ``file_name`` appears in ``seen_files`` aren't opened.
    """
    location = Location(spark, folder)
    if location.census(SPARK_IGNORED_GLOB)[0] == 0:
        return None
    file_names = _list_ignored_files(location)
    if seen_files is not None:
        file_names = file_names.join(seen_files, "file_name", "anti")
    file_names = file_names.repartition(
        spark.sparkContext.defaultParallelism, "file_name"
    )
    return _read_named_files(location, file_names).filter(is_document_file())


def files_to_messages(files: DataFrame) -> DataFrame:
    """Convert each file to a message with no attributes, so equal contents aren't deduplicated."""
    return as_messages(
        files,
        message_id=col("file_name"),
        publish_time=col("modified_time"),
        ordering_key=lit(None),
        attributes=create_map(),
        payload=col("file_bytes"),
    )


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``file_bytes`` to ``file_name`` in a new folder, from the executors."""
    target = Location(files.sparkSession, folder)
    if target.exists():
        raise FileExistsError(folder)
    with target.draft() as staging_dir:
        staging_dir.make_folder()
        uri = _arrow_uri(staging_dir)

        def write_partition(rows: Iterator[Row]) -> None:
            fs, root = FileSystem.from_uri(uri)
            for name, content in rows:
                if "/" in name or name in ("", ".", ".."):
                    raise ValueError(f"{name!r} is not a plain file name")
                with fs.open_output_stream(f"{root}/{name}", compression=None) as file:
                    file.write(content)

        files.select("file_name", "file_bytes").foreachPartition(write_partition)


def _scan_documents(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    schema = "path string, modificationTime timestamp, length long, content binary"
    files = reader.load(folder, "binaryFile", schema, pathGlobFilter="*.json")
    readable_files = files.filter(~col("_metadata.file_name").contains(":")).select(
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").alias("modified_time"),
        col("content").alias("file_bytes"),
    )
    return readable_files.filter(is_document_file())


def _arrow_uri(folder: Location) -> str:
    return folder.uri.replace("s3a://", "s3://", 1)


def _list_ignored_files(folder: Location) -> DataFrame:
    uri = _arrow_uri(folder)

    def list_folder(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        file_names = (info.base_name for info in fs.get_file_info(FileSelector(root)))
        ignored_names = [
            name
            for name in file_names
            if name.endswith(".json") and (name[0] == "_" or ":" in name)
        ]
        yield pa.record_batch([pa.array(ignored_names, pa.string())], ["file_name"])

    return folder.spark.range(1, numPartitions=1).mapInArrow(
        list_folder, "file_name string"
    )


def _read_named_files(folder: Location, file_names: DataFrame) -> DataFrame:
    uri = _arrow_uri(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            paths = [f"{root}/{name}" for name in batch["file_name"].to_pylist()]
            for info in filter(lambda info: info.is_file, fs.get_file_info(paths)):
                with fs.open_input_file(info.path) as file:
                    row = [[info.base_name], [info.mtime], [file.read()]]
                yield pa.record_batch(row, names=UPLOADED_FILE_SCHEMA.names)

    return file_names.mapInArrow(read_partition, UPLOADED_FILE_SCHEMA)
