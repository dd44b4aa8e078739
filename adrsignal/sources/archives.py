"""Quarterly archive files unpacked into raw text lines.

Each quarterly release is a ZIP archive holding the `$`-separated text
files of the report tables, often inside folders, next to documents (PDF
or Word guides) that are not data.  Spark reads the archives as binary
files; each archive is unpacked by one task, which streams its data
members out as batches of ``(quarter, file_name, line_no, raw)`` rows, the
same shape as the raw-lines table the extract parser reads.  Folders and
documents are skipped; the quarter comes from the member's name
(``DEMO25Q1.txt`` is 2025Q1).
"""

from __future__ import annotations

import io
import os
import re
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "quarter string, file_name string, line_no bigint, raw binary"

# Member extensions that are documents, not data.
DOCUMENT_EXTENSIONS = (".pdf", ".doc", ".docx", ".rtf", ".htm", ".html")

_QUARTER = re.compile(r"(\d{2})Q([1-4])", re.IGNORECASE)

# Lines handed to Spark per Arrow batch.
BATCH_LINES = 50_000


def member_quarter(name: str) -> str | None:
    """Quarter named in a member file name, ``YYYYQn`` (two-digit years are 20yy)."""
    found = _QUARTER.search(os.path.basename(name))
    if not found:
        return None
    return f"20{found.group(1)}Q{found.group(2)}"


def is_data_member(info: zipfile.ZipInfo) -> bool:
    name = info.filename
    return (not info.is_dir() and not name.lower().endswith(DOCUMENT_EXTENSIONS)
            and member_quarter(name) is not None)


def _lines_of_archive(content: bytes, batch_lines: int):
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        for info in archive.infolist():
            if not is_data_member(info):
                continue
            quarter = member_quarter(info.filename)
            file_name = os.path.basename(info.filename)
            rows: list[bytes] = []
            start = 1
            with archive.open(info) as member:
                # Lines end in \n; a \r before it is part of the terminator.
                for raw in member:
                    rows.append(raw.rstrip(b"\n").removesuffix(b"\r"))
                    if len(rows) == batch_lines:
                        yield _batch(quarter, file_name, start, rows)
                        start += len(rows)
                        rows = []
            if rows:
                yield _batch(quarter, file_name, start, rows)


def _batch(quarter: str, file_name: str, start: int, rows: list[bytes]) -> pd.DataFrame:
    return pd.DataFrame({"quarter": quarter, "file_name": file_name,
                         "line_no": range(start, start + len(rows)), "raw": rows})


def _unpack(batch_lines: int):
    def run(batches):
        for files in batches:
            for content in files["content"]:
                yield from _lines_of_archive(content, batch_lines)
    return run


def read_archive_lines(spark: SparkSession, path: str, pattern: str = "*.zip",
                       batch_lines: int = BATCH_LINES) -> DataFrame:
    """Raw lines of every data file inside the archives under ``path``.

    One archive is one input row, so archives spread over tasks; lines
    leave each task in bounded Arrow batches.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(path).select("content"))
    return files.mapInPandas(_unpack(batch_lines), LINE_SCHEMA)
