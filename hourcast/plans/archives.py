"""Jobs over landed station archives: catalog, layout audit, ingest, overlaps and the archive panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.config import new_run_dir
from hourcast.operators import panel as panel_ops
from hourcast.sources import archives as arc
from hourcast.sources.tables import read_table


def _archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_archives")


def _selected(spark, data_dir, stations, periods) -> DataFrame:
    cat = arc.archive_catalog(_archives(spark, data_dir), stations, periods)
    arc.require_archives(cat)
    return cat


def archive_catalog(
    spark: SparkSession, data_dir: str, stations: Sequence[int] | None = None, periods: Sequence[str] | None = None
) -> DataFrame:
    """Landed archives of the chosen stations and periods; fails when none match."""
    cat = _selected(spark, data_dir, stations, periods)
    return cat.select("path", "stn", "first_day", "last_day", "length")


def archive_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive: header style, line ends and counts of each kind of line."""
    archives = _archives(spark, data_dir)
    return arc.header_audit(archives, arc.classify_lines(arc.archive_lines(archives)))


def ingest_archives(
    spark: SparkSession,
    archives: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Parse archives, write good rows to ``<out>/observations`` and bad lines to ``<out>/quarantine``."""
    classified = arc.classify_lines(arc.archive_lines(archives)).checkpoint()
    arc.quarantined_lines(classified).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    arc.parse_observations(classified).write.mode("overwrite").parquet(f"{out_dir}/observations")
    return spark.read.parquet(f"{out_dir}/observations")


def archive_ingest(
    spark: SparkSession,
    data_dir: str,
    stations: Sequence[int] | None = None,
    periods: Sequence[str] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Typed hourly observation rows of every selected archive; unreadable lines are quarantined."""
    selected = _selected(spark, data_dir, stations, periods)
    return ingest_archives(spark, selected, out_dir or new_run_dir(spark, "archive_ingest"))


def archive_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station hours delivered by more than one archive line and whether the copies agree."""
    classified = arc.classify_lines(arc.archive_lines(_archives(spark, data_dir)))
    return arc.archive_overlaps(arc.parse_observations(classified))


def archive_panel(
    spark: SparkSession,
    data_dir: str,
    stations: Sequence[int] | None = None,
    periods: Sequence[str] | None = None,
    prefix: str = "ST_",
    out_dir: str | None = None,
) -> DataFrame:
    """Selected archives to the gap-free hourly panel, written per station.

    Arrival order is path, then line number: of two rows for the same station
    and hour the one from the earlier path wins.
    """
    return panel_of_archives(spark, _selected(spark, data_dir, stations, periods), prefix, out_dir or new_run_dir(spark, "archive_panel"))


def panel_of_archives(spark: SparkSession, archives: DataFrame, prefix: str, out_dir: str) -> DataFrame:
    """Ingest archives and write their panel per station, both below ``out_dir``."""
    obs = ingest_archives(spark, archives, f"{out_dir}/ingest")
    panel = panel_ops.station_panel(obs, prefix=prefix, order=F.struct("path", "line_no"))
    panel_ops.write_panel(panel, f"{out_dir}/panel")
    return panel_ops.read_panel(spark, f"{out_dir}/panel")
