"""Read lines from all files under a location, including hidden files that Spark would skip.

Spark ignores files whose names start with ``_`` or ``.``. These files are aliased in a Hadoop
ViewFS mount table scoped to one read, so they are split like any other file without being copied.
"""

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    ifnull,
    lit,
    map_from_arrays,
    regexp_replace,
    replace,
    try_element_at,
    url_decode,
)

from tillbook.storage.files import Folder, unique_name

# Marker and metadata files that writers and file managers create alongside the data.
_MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_(started|committed)_\w+|\.DS_Store|\..*\.crc"
)


class TextFiles:
    """Text reader for a single file, or for all files under a folder, recursively.

    Attributes:
        lines: The ``text`` of every line, with its source ``uri`` and ``split``.
        count: The number of files, including empty files.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        mount_table = unique_name("hidden")
        hidden_uris = Folder(spark, location).hidden_files(ignored=_MARKER_FILE_PATTERN)
        links = {f"/{i}{_extension(uri)}": uri for i, uri in enumerate(hidden_uris)}
        self._real_uris = {
            f"viewfs://{mount_table}{name}": uri for name, uri in links.items()
        }
        mounts = {
            f"fs.viewfs.mounttable.{mount_table}.link.{name}": uri
            for name, uri in links.items()
        }
        self._reads = [
            spark.read.options(**mounts).text(
                paths, lineSep="\n", recursiveFileLookup=True
            )
            for paths in ([str(location)], list(self._real_uris))
            if paths
        ]
        metadata_columns = (
            "_metadata.file_path AS uri",
            "_metadata.file_block_start AS split",
        )
        self.lines = reduce(
            DataFrame.union,
            (df.selectExpr(*metadata_columns, "value AS text") for df in self._reads),
        )
        # Count through _jdf to avoid transferring the file names from the JVM to Python.
        self.count = sum(len(df._jdf.inputFiles()) for df in self._reads)

    def path_of(self, uri: Column) -> Column:
        """Resolve a line's ``uri`` to the original, URL-decoded file path."""
        if self._real_uris:
            uri_map = map_from_arrays(
                *map(lit, map(list, zip(*self._real_uris.items())))
            )
            uri = ifnull(try_element_at(uri_map, uri), uri)
        # Spark reports local files as both file:/x and file:///x.
        normalized_uri = regexp_replace(uri, r"\Afile:/+", "file:/")
        return url_decode(replace(normalized_uri, lit("+"), lit("%2B")))

    def listing(self) -> DataFrame:
        """Return one row per file, with its path in ``source_file``."""
        uris = [(uri,) for df in self._reads for uri in df.inputFiles()]
        uris_df = self._spark.createDataFrame(uris, "uri string")
        return uris_df.select(self.path_of(col("uri")).alias("source_file"))


def _extension(uri: str) -> str:
    """Return the file extension, which Spark uses to infer the compression codec."""
    return re.search(r"(\.\w+)?$", uri)[0]
