"""Tab-separated tables shipped inside ZIP archives.

A county gazetteer is published as a ZIP whose first ``.txt`` member is a
headed tab-separated table.  ZIP is not a splittable format, so each archive
is one task: ``binaryFile`` hands the archive bytes to a Pandas function that
opens the member and streams its lines out in bounded batches, so the
decompressed table never sits whole in memory.  Splitting the lines into
fields is back in Spark expressions.  Many archives spread over many tasks.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINES_SCHEMA = "archive string, member string, line_no long, line string"
BATCH_LINES = 20_000


def first_text_member(names: list[str]) -> str | None:
    """The first member, in archive order, whose name ends in ``.txt``."""
    return next((n for n in names if n.lower().endswith(".txt")), None)


def _archive_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for archive, content in zip(batch["path"], batch["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                member = first_text_member(zf.namelist())
                if member is None:
                    continue
                with zf.open(member) as fh:
                    text = io.TextIOWrapper(fh, encoding="utf-8", newline="")
                    buf: list[str] = []
                    start = 0
                    for i, line in enumerate(text):
                        buf.append(line.rstrip("\r\n"))
                        if len(buf) == BATCH_LINES:
                            yield _lines_frame(archive, member, start, buf)
                            start, buf = i + 1, []
                    if buf:
                        yield _lines_frame(archive, member, start, buf)


def _lines_frame(archive: str, member: str, start: int, lines: list[str]) -> pd.DataFrame:
    return pd.DataFrame({"archive": archive, "member": member,
                         "line_no": range(start, start + len(lines)), "line": lines})


def read_zipped_tsv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read the first text member of every ``*.zip`` under ``path``.

    The member's first line is its header; data lines are split on tabs into
    ``columns`` by position (a missing trailing field is NULL).  Values stay
    text as landed.  ``source_archive`` names the archive each row came from.
    """
    archives = (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip")
                .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    lines = archives.mapInPandas(_archive_lines, LINES_SCHEMA)
    fields = F.split(F.col("line"), "\t", -1)
    return (lines.where((F.col("line_no") > 0) & (F.length("line") > 0))
            .select(*[F.get(fields, i).alias(c) for i, c in enumerate(columns)],
                    F.regexp_extract("archive", r"([^/]+)$", 1).alias("source_archive")))
