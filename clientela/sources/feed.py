"""Daily file feeds: gzipped, pipe-delimited, headerless text files in one directory per date."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from datetime import date

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clientela.session import map_concurrently
from clientela.sources.control import literal_table
from clientela.sources.tables import MAX_FILE_AGE
from clientela.sources.workspace import StagingArea, resolve_hadoop_path

# Quotes are escaped by doubling them, so a backslash is an ordinary character. Whitespace is preserved.
_CSV_DIALECT = {
    "sep": "|",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_OPTIONS = {**_CSV_DIALECT, "multiLine": True, "mode": "FAILFAST"}
_DATE_GLOB = "[0-9]" * 8


@dataclass(frozen=True)
class Feed:
    """A file feed laid out as ``root/yyyyMMdd/<any subdirectory>/<name>_yyyyMMdd.txt.gz``.

    A day can have several part files, one per subdirectory. Every field is read as a string, and empty strings
    become null. Readers add ``file_date``, parsed from the file name, and ``file_path``.
    """

    spark: SparkSession
    root: str
    name: str
    fields: tuple[str, ...]
    line_end: str = "\n"

    @property
    def schema(self) -> StructType:
        """The feed's schema, with every field typed as a string."""
        return StructType([StructField(field, StringType()) for field in self.fields])

    def delivered_dates(self) -> list[date]:
        """List the dates that have a file, in ascending order, without opening any file."""
        date_dirs = self._matches(f"{self.root}/{_DATE_GLOB}")
        return sorted(
            filter(
                self.has_file,
                (date.fromisoformat(date_dir.getName()) for date_dir in date_dirs),
            )
        )

    def has_file(self, day: date) -> bool:
        """Return whether at least one part file exists for ``day``."""
        return next(self._matches(self._pattern(f"{day:%Y%m%d}")), None) is not None

    def read(self, days: Collection[date]) -> DataFrame:
        """Read the files for the given days, skipping days that have no file."""
        date_dirs = [
            f"{self.root}/{day:%Y%m%d}"
            for day in sorted(set(days))
            if self.has_file(day)
        ]
        if not date_dirs:
            fields_ddl = ", ".join(f"{field} string" for field in self.fields)
            return literal_table(
                self.spark, [], f"file_date date, {fields_ddl}, file_path string"
            )
        reader = self.spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=f"{self.name}_{_DATE_GLOB}.txt.gz"
        )
        return _add_file_metadata(
            reader.csv(date_dirs, self.schema, lineSep=self.line_end, **_READ_OPTIONS)
        )

    def stream(self, files_per_batch: int) -> DataFrame:
        """Read the feed as a stream of whole files in arrival order, regardless of file age."""
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
        )
        return _add_file_metadata(
            reader.csv(
                self._pattern(_DATE_GLOB),
                self.schema,
                lineSep=self.line_end,
                **_READ_OPTIONS,
            )
        )

    def deliver(self, df: DataFrame, rows_per_file: int = 1_000_000) -> None:
        """Append ``df``, which must have ``file_date`` and the feed's fields, as new files. Existing files are kept.

        Gzip is not splittable, so a large day is written as multiple part files. Executors write them to a staging
        directory, and each is then renamed to its final path so that readers never see a partial file.
        """
        output_df = df.select(
            F.date_format("file_date", "yyyyMMdd").alias("day"), *self.fields
        )
        writer = output_df.hint("rebalance", "day").write.partitionBy("day")
        with StagingArea(self.spark) as staging:
            writer.option("maxRecordsPerFile", rows_per_file).csv(
                staging.folder,
                compression="gzip",
                quoteAll=True,
                lineSep=self.line_end,
                **_CSV_DIALECT,
            )
            map_concurrently(
                self.spark,
                self._move_into_place,
                self._matches(f"{staging.folder}/day=*/part-*"),
            )

    def _pattern(self, day: str, subdir: str = "*") -> str:
        return f"{self.root}/{day}/{subdir}/{self.name}_{day}.txt.gz"

    def _matches(self, pattern: str) -> Iterator[JavaObject]:
        file_system, glob_path = resolve_hadoop_path(self.spark, pattern)
        return (status.getPath() for status in file_system.globStatus(glob_path) or ())

    def _move_into_place(self, part_file: JavaObject) -> None:
        day = part_file.getParent().getName().removeprefix("day=")
        destination = self._pattern(day, part_file.getName().removesuffix(".csv.gz"))
        file_system, target_path = resolve_hadoop_path(self.spark, destination)
        if not (
            file_system.mkdirs(target_path.getParent())
            and file_system.rename(part_file, target_path)
        ):
            raise OSError(
                f"could not move {part_file} to {destination}; both must be on one file system"
            )


def _add_file_metadata(df: DataFrame) -> DataFrame:
    """Add ``file_date`` and ``file_path``. Files in another date's directory are pruned without being opened."""
    matches_dir_date = F.col("_metadata.file_path").rlike(
        r"/([0-9]{8})/[^/]+/[^/]+_\1\.txt\.gz\z"
    )
    file_date = F.to_date(
        F.substring("_metadata.file_name", -len("yyyyMMdd.txt.gz"), len("yyyyMMdd")),
        "yyyyMMdd",
    )
    return df.filter(matches_dir_date).select(
        file_date.alias("file_date"), "*", "_metadata.file_path"
    )
