"""Write one user-facing file per branch, named after that branch.

Tasks write to a staging folder, and the files are then renamed to replace the previous run's.
Each output format has its own file names and its own manifest of current files. Files listed in
the previous manifest but not written by the new run are moved to ``_retired`` so they are not
mistaken for current output. No other files are modified.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_replace,
    replace,
    sha1,
    substring,
    url_encode,
    when,
)

from tillbook.operators.sizing import repartition_for_compute
from tillbook.storage.files import Folder, unique_name

DEFAULT_PREFIX = "DSR_"
RETIRED_DIR = "_retired"

# Suffix per output format. Encoded branch names never contain a tilde, so formats cannot collide.
TABLE_SUFFIX = ".csv"
CELLS_SUFFIX = "~cells.csv"
WORKBOOK_SUFFIX = ".xlsx"

# File systems limit names to 255 bytes; reserve some for checksum and retired file names.
_MAX_FILE_NAME_LENGTH = 230
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class BranchFiles:
    """Per-branch files of one format in an output folder, named ``<prefix><branch><suffix>``.

    Attributes:
        complete: Whether a write covers all branches. If false, other branches' files are kept.
    """

    output_dir: str
    prefix: str = DEFAULT_PREFIX
    suffix: str = TABLE_SUFFIX
    complete: bool = True

    def write_csv(self, df: DataFrame, order_by: Sequence[str]) -> list[str]:
        """Write one CSV file with a header per ``branch`` and return the file names."""
        partitioned_df = repartition_for_compute(with_file_key(df), "file_key")
        writer = partitioned_df.sortWithinPartitions(
            "file_key", *order_by
        ).write.format("csv")
        return self.publish(
            writer.options(**_CSV_OPTIONS), df, schema=df.schema.toDDL()
        )

    def read_csv(self, spark: SparkSession) -> DataFrame:
        """Read and union the files in the manifest, filling missing columns with nulls."""
        folder = Folder(spark, self.output_dir)
        manifest = json.loads(folder.read(self._manifest_name))
        combined_df = spark.createDataFrame([], manifest["schema"])
        for schema in {entry["schema"] for entry in manifest["files"].values()}:
            names = [
                name
                for name, entry in manifest["files"].items()
                if entry["schema"] == schema
            ]
            # A non-empty nullValue preserves quoted empty fields as empty strings.
            reader = spark.read.schema(schema).options(**_CSV_OPTIONS, nullValue="\0")
            csv_df = reader.csv([folder.child(name) for name in names], multiLine=True)
            combined_df = combined_df.unionByName(csv_df, allowMissingColumns=True)
        return combined_df

    def publish(
        self, writer: DataFrameWriter, df: DataFrame, **metadata: str
    ) -> list[str]:
        """Write one file per ``branch`` in ``df`` and record the files in the manifest.

        The writer's rows must come from :func:`with_file_key`, with each key in a single partition.
        The manifest stores each file's full branch name along with ``metadata``.
        """
        folder = Folder(df.sparkSession, self.output_dir)
        file_name_col = branch_file_name(self.prefix, self.suffix)
        branches = (
            with_file_key(df.select("branch").distinct())
            .select("*", file_name_col)
            .collect()
        )
        with folder.new_temporary_folder("_staging") as staging:
            staging_writer = writer.options(compression="none", maxRecordsPerFile=0)
            staging_writer.partitionBy("file_key").save(
                folder.child(f"{staging}/parts")
            )
            staged_files = {
                f"{staging}/parts/file_key={key}": file for _, key, file in branches
            }
            folder.move_only_files(staged_files)
        written_files = {
            file: {"branch": branch, **metadata} for branch, _, file in branches
        }

        has_manifest = folder.exists(self._manifest_name)
        previous_files = (
            json.loads(folder.read(self._manifest_name))["files"]
            if has_manifest
            else {}
        )
        current_files = (
            written_files if self.complete else previous_files | written_files
        )
        if stale_files := set(previous_files).difference(current_files):
            folder.make(RETIRED_DIR)
            for file in stale_files.intersection(folder.entries()):
                folder.move(file, f"{RETIRED_DIR}/{unique_name(file)}")
        manifest = json.dumps({"files": current_files, **metadata}, sort_keys=True)
        folder.write(self._manifest_name, manifest.encode(), replace=True)
        return sorted(written_files)

    @property
    def _manifest_name(self) -> str:
        return f"_{self.prefix}manifest{self.suffix}.json"


def with_file_key(df: DataFrame) -> DataFrame:
    """Add ``file_key``, a fixed-length hash of ``branch`` used to partition the staged files."""
    return df.withColumn("file_key", sha1("branch"))


def branch_file_name(prefix: str, suffix: str) -> Column:
    """Build ``<prefix><branch><suffix>``, percent-encoding the branch to get a safe file name.

    Names that exceed the length limit are truncated, with a hash appended to keep them unique.
    """
    if not re.fullmatch(r"([A-Za-z0-9][A-Za-z0-9_. -]{0,39})?", prefix):
        raise ValueError(
            f"a prefix is a letter or digit and up to 39 of those or '_. -', not {prefix!r}"
        )
    max_stem_length = _MAX_FILE_NAME_LENGTH - len(prefix) - len(suffix)
    stem = replace(url_encode("branch"), lit("*"), lit("%2A"))
    truncated_stem = concat(
        substring(stem, 1, max_stem_length - 41), lit("~"), sha1("branch")
    )
    safe_stem = when(length(stem) <= max_stem_length, stem).otherwise(truncated_stem)
    # Without a prefix, a name could start with "." or "_", and readers would skip it as hidden.
    return regexp_replace(
        concat(lit(prefix), safe_stem, lit(suffix)), r"\A(?=[._])", "~"
    )
