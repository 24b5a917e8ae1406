"""Landed station archives: catalog, unzip to text lines, parse into observation rows.

Each archive is a zip holding one text member of comma-separated lines
``STN,DATE,HOUR,T,FH,FF,FX,U,P,Q,RH`` with padded fields: DATE ``yyyymmdd``,
HOUR 0-23, T FH FF FX P RH in tenths of their unit, U and Q whole numbers.
Files may start with ``#`` comment lines, carry the header on a comment line,
on a plain line or not at all, use CRLF line ends and contain blank lines,
blank fields and junk values.

Only the unzip step runs in Python (``mapInPandas``, one archive at a time, since
zip files are not splittable); classification, validation and typing of the
lines are column expressions.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.numeric import INTEGER_TEXT

# File name of a landed archive: obs_<STN>_<first day>-<last day>.zip
ARCHIVE_NAME = r"^obs_([0-9]+)_([0-9]{8})-([0-9]{8})\.zip$"
# Field order of a data line.
FIELDS = ["STN", "DATE", "HOUR", "T", "FH", "FF", "FX", "U", "P", "Q", "RH"]
# Value fields stored in tenths of their unit (divided by 10 on ingest); U and Q are whole numbers.
TENTHS = {"T", "FH", "FF", "FX", "P", "RH"}
# Output column for each value field (T is the target y).
VALUE_COLUMNS = {"T": "y", "FH": "FH", "FF": "FF", "FX": "FX", "U": "U", "P": "P", "Q": "Q", "RH": "RH"}
LINE_SCHEMA = "path string, line_no bigint, line string, crlf boolean"


def scan_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read landed archive files as ``path, modification_time, length, content``."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "obs_*.zip")
        .option("recursiveFileLookup", "true")
        .load(landing_dir)
        .withColumnRenamed("modificationTime", "modification_time")
    )


def _date(text: Column) -> Column:
    return F.try_make_timestamp_ntz(
        F.substring(text, 1, 4).cast("int"),
        F.substring(text, 5, 2).cast("int"),
        F.substring(text, 7, 2).cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit(0),
    )


def archive_catalog(
    archives: DataFrame,
    stations: Sequence[int] | None = None,
    periods: Sequence[str] | None = None,
) -> DataFrame:
    """Archives whose file name is ``obs_<STN>_<period>.zip`` with STN and period selected.

    Returns path, stn, first_day, last_day and length, plus ``content`` when the
    input has it.  Matching is exact and case-sensitive.
    """
    name = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    stn = F.regexp_extract(name, ARCHIVE_NAME, 1)
    first = F.regexp_extract(name, ARCHIVE_NAME, 2)
    last = F.regexp_extract(name, ARCHIVE_NAME, 3)
    extra = ["content"] if "content" in archives.columns else []
    cat = archives.select(
        "path",
        name.rlike(ARCHIVE_NAME).alias("_match"),
        stn.try_cast("bigint").alias("stn"),
        F.concat(first, F.lit("-"), last).alias("_period"),
        _date(first).cast("date").alias("first_day"),
        _date(last).cast("date").alias("last_day"),
        "length",
        *extra,
    )
    cat = cat.where(F.col("_match") & F.col("stn").isNotNull() & F.col("first_day").isNotNull() & F.col("last_day").isNotNull())
    if stations is not None:
        cat = cat.where(F.col("stn").isin([int(s) for s in stations]))
    if periods is not None:
        cat = cat.where(F.col("_period").isin(list(periods)))
    return cat.drop("_match", "_period")


def require_archives(catalog: DataFrame) -> None:
    if catalog.isEmpty():
        raise ValueError("no landed archive matches the station and period lists")


def archive_lines(archives: DataFrame) -> DataFrame:
    """One row per text line of every archive: path, line_no (from 1), line (CR dropped), crlf.

    The unzip function is defined here so that it is shipped to the executors by
    value and needs nothing but the standard library and pandas there.
    """

    def unzip_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    names = [n for n in zf.namelist() if not n.endswith("/")]
                    text = zf.read(names[0]).decode("utf-8", errors="replace") if names else ""
                parts = text.split("\n")
                if parts and parts[-1] == "":
                    parts.pop()
                crlf = [p.endswith("\r") for p in parts]
                lines = [p[:-1] if c else p for p, c in zip(parts, crlf)]
                if lines:
                    yield pd.DataFrame({"path": path, "line_no": range(1, len(lines) + 1), "line": lines, "crlf": crlf})

    return archives.select("path", "content").mapInPandas(unzip_lines, LINE_SCHEMA)


def _trim(text: Column) -> Column:
    """The field without white space of any kind around it."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def _is_int(text: Column) -> Column:
    """An integer that fits 64 bits."""
    return _trim(text).rlike(INTEGER_TEXT) & _trim(text).try_cast("bigint").isNotNull()


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add the line kind and, for data lines, the validation result and junk count.

    Kinds: 'blank' (only white space), 'header' (first field, trimmed and without
    '#', is STN), 'comment' (starts with '#'), 'data' (any other).  ``is_comment``
    marks comment lines, header comments included.
    """
    line = F.col("line")
    fields = F.split(line, ",", -1)
    first = _trim(F.regexp_replace(F.try_element_at(fields, F.lit(1)), "#", ""))
    blank = line.rlike(r"^\s*$")
    comment = line.startswith("#")
    header = ~blank & (first == "STN")
    kind = F.when(blank, "blank").when(header, "header").when(comment, "comment").otherwise("data")
    f = [F.try_element_at(fields, F.lit(i + 1)) for i in range(len(FIELDS))]
    date = _trim(f[1])
    hour = _trim(f[2])
    good = (
        (F.size(fields) == len(FIELDS))
        & _is_int(f[0])
        & date.rlike(r"^[0-9]{8}$")
        & _date(date).isNotNull()
        & _is_int(hour)
        & hour.try_cast("int").between(0, 23)
    )
    is_data = kind == "data"
    junk = F.aggregate(
        F.slice(fields, 4, 8),
        F.lit(0),
        lambda acc, v: acc + F.when((_trim(v) != "") & ~_trim(v).rlike(INTEGER_TEXT), 1).otherwise(0),
    )
    return lines.select(
        "*",
        kind.alias("kind"),
        (comment & ~blank).alias("is_comment"),
        F.when(is_data, ~good).otherwise(False).alias("bad"),
        F.when(is_data & good, junk).otherwise(0).alias("junk"),
    )


def header_audit(archives: DataFrame, classified: DataFrame) -> DataFrame:
    """Per archive: header style, CRLF use and counts of each line kind; zeros for one without lines."""
    hdr_comment = (F.col("kind") == "header") & F.col("is_comment")
    hdr_plain = (F.col("kind") == "header") & ~F.col("is_comment")
    agg = classified.groupBy("path").agg(
        F.max(hdr_comment.cast("int")).alias("_hc"),
        F.max(hdr_plain.cast("int")).alias("_hp"),
        F.max(F.col("crlf").cast("int")).alias("_crlf"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("is_comment")).alias("comment_lines"),
        F.count_if(F.col("kind") == "blank").alias("blank_lines"),
        F.count_if(F.col("kind") == "data").alias("data_lines"),
        F.count_if(F.col("bad")).alias("bad_lines"),
        F.sum("junk").cast("long").alias("junk_values"),
    )
    style = F.when(F.col("_hc") == 1, "comment").when(F.col("_hp") == 1, "plain").otherwise("none")
    counts = ["lines", "comment_lines", "blank_lines", "data_lines", "bad_lines", "junk_values"]
    return archives.select("path").join(agg, "path", "left").select(
        "path",
        style.alias("header_style"),
        F.coalesce(F.col("_crlf") == 1, F.lit(False)).alias("crlf"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
    )


def _value(text: Column, field: str) -> Column:
    t = _trim(text)
    v = F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint")).cast("double")
    return v / 10.0 if field in TENTHS else v


def parse_observations(classified: DataFrame) -> DataFrame:
    """Typed observation rows of the good data lines: path, line_no, STN, ds and the eight measures."""
    good = classified.where((F.col("kind") == "data") & ~F.col("bad"))
    fields = F.split(F.col("line"), ",", -1)
    f = {name: F.try_element_at(fields, F.lit(i + 1)) for i, name in enumerate(FIELDS)}
    date = _trim(f["DATE"])
    ds = F.try_make_timestamp_ntz(
        F.substring(date, 1, 4).cast("int"),
        F.substring(date, 5, 2).cast("int"),
        F.substring(date, 7, 2).cast("int"),
        _trim(f["HOUR"]).cast("int"),
        F.lit(0),
        F.lit(0),
    )
    return good.select(
        "path",
        "line_no",
        _trim(f["STN"]).cast("bigint").alias("STN"),
        ds.alias("ds"),
        *[_value(f[src], src).alias(dst) for src, dst in VALUE_COLUMNS.items()],
    )


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Unreadable data lines with path, line number and the raw text."""
    return classified.where(F.col("bad")).select("path", "line_no", "line")


def archive_overlaps(observations: DataFrame) -> DataFrame:
    """Station hours delivered on more than one archive line, and whether the copies agree."""
    values = F.struct(*[F.col(c) for c in VALUE_COLUMNS.values()])
    agg = observations.groupBy("STN", "ds").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("path").alias("archives"),
        F.min("path").alias("first_path"),
        F.min(values).alias("_lo"),
        F.max(values).alias("_hi"),
    )
    return agg.where(F.col("copies") > 1).select(
        "STN", "ds", "copies", "archives", "first_path", F.col("_lo").eqNullSafe(F.col("_hi")).alias("agree")
    )
