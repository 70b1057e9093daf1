"""CSV files under names of their own, written by the tasks that hold their rows.

Spark's writers name their part files themselves. This data source writes each
group of rows to the file that a column names.
"""

from __future__ import annotations

import csv
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage


@dataclass
class Written(WriterCommitMessage):
    files: int


class NamedCsvWriter(DataSourceWriter):
    """Writes rows (file name, fields...) that arrive grouped by file name."""

    def __init__(self, folder: str, columns: list[str]):
        self.folder, self.columns = folder, columns

    def write(self, iterator: Iterator) -> Written:
        store, folder = fs.FileSystem.from_uri(self.folder)
        files = 0
        for name, rows in groupby(iterator, key=lambda row: row[0]):
            # A file gets its name when it is complete; a repeated task replaces it by an equal one.
            unfinished = f"{folder}/.{uuid.uuid4().hex}"
            with store.open_output_stream(unfinished) as out, io.TextIOWrapper(out, encoding="utf-8", newline="") as text:
                lines = csv.writer(text, quoting=csv.QUOTE_NOTNULL, lineterminator="\n")
                lines.writerow(self.columns)
                lines.writerows(row[1:] for row in rows)
            store.move(unfinished, f"{folder}/{name}")
            files += 1
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        """Mark the folder complete, noting how many files it was given."""
        store, folder = fs.FileSystem.from_uri(self.folder)
        with store.open_output_stream(f"{folder}/_SUCCESS") as out:
            out.write(str(sum(m.files for m in messages if m)).encode())


class NamedCsv(DataSource):
    @classmethod
    def name(cls) -> str:
        return "named_csv"

    def writer(self, schema, overwrite: bool) -> NamedCsvWriter:
        return NamedCsvWriter(self.options["path"], schema.fieldNames()[1:])


def can_name_files(folder: str) -> bool:
    """Whether tasks can write below ``folder`` themselves: a mounted path or a store that Arrow reaches."""
    try:
        fs.FileSystem.from_uri(folder)
    except (pa.ArrowInvalid, OSError):
        return False
    return True


def write_named_csv(df: DataFrame, folder: str, file_name: str, order: list[str]) -> None:
    """Write one headered CSV file per value of ``file_name``, its rows in ``order``.

    Every file is written by one task. Fields are quoted unless NULL, so empty
    text and NULL stay apart. Files of the same names are replaced, others stay.
    """
    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1], recursive=True)
    df.sparkSession.dataSource.register(NamedCsv)
    fields = [F.col(c).cast("string").alias(c) for c in df.columns if c != file_name]
    ordered = df.repartition(file_name).sortWithinPartitions(file_name, *order)
    ordered.select(file_name, *fields).write.format("named_csv").mode("append").save(folder)
