"""Landed archives: catalog, layout audit, parsing and quarantine on zips built here.

All archive contents below are made up for the test.
"""

from __future__ import annotations

import io
import zipfile
from datetime import datetime

import pytest

from hourcast.operators.panel import station_panel
from hourcast.sources import archives as arc
from pyspark.sql import functions as F

SCHEMA = "path string, modification_time timestamp, length bigint, content binary"

COMMENTED = (
    "# invented station file\n"
    "# STN,DATE,HOUR,    T,  FH,  FF,  FX,   U,     P,    Q,   RH\n"
    "  101,20240101,  00,  100,  10,  10,  20,  80, 10100,    0,    0\n"
    "  101,20240101,  01,     ,  10,  10,  20,  80, 10100, ////,    0\n"
    "\n"
    "  101,20240101,  02,  120,  10,  10,  20,  80, 10100,    x,    5\n"
    "  101,20240230,  03,  130,  10,  10,  20,  80, 10100,    0,    0\n"
    "  101,20240101,  24,  130,  10,  10,  20,  80, 10100,    0,    0\n"
    "  101,20240101,  03,  130,  10\n"
)
PLAIN = (
    "STN,DATE,HOUR,T,FH,FF,FX,U,P,Q,RH\r\n"
    "101,20240101,2,999,10,10,20,80,10100,0,0\r\n"
    "101,20240101,3,140,10,10,20,n/a,10100,0,9999999\r\n"
)
NONE = "101,20240101,4,160,10,10,20,80,10100,0,0\n"


def zipped(name: str, text: str) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr(name, text)
    return buf.getvalue()


@pytest.fixture()
def landed(spark):
    files = [
        ("file:/landing/obs_101_20240101-20240101.zip", COMMENTED),
        ("file:/landing/obs_101_20240102-20240102.zip", PLAIN),
        ("file:/landing/obs_101_20240103-20240103.zip", NONE),
        ("file:/landing/OBS_101_20240104-20240104.zip", NONE),
        ("file:/landing/obs_102_2024-20240105.zip", NONE),
    ]
    rows = [(p, datetime(2024, 2, 1), len(zipped("m.txt", t)), zipped("m.txt", t)) for p, t in files]
    return spark.createDataFrame(rows, SCHEMA)


def test_catalog(landed):
    cat = arc.archive_catalog(landed).collect()
    assert sorted(r["path"].rsplit("/", 1)[1] for r in cat) == [
        "obs_101_20240101-20240101.zip", "obs_101_20240102-20240102.zip", "obs_101_20240103-20240103.zip"
    ]
    picked = arc.archive_catalog(landed, stations=[101], periods=["20240102-20240102"]).collect()
    assert len(picked) == 1 and picked[0]["first_day"].isoformat() == "2024-01-02"
    with pytest.raises(ValueError):
        arc.require_archives(arc.archive_catalog(landed, stations=[999]))


def test_audit(landed):
    cat = arc.archive_catalog(landed)
    audit = {r["path"].rsplit("_", 1)[1]: r for r in arc.header_audit(cat, arc.classify_lines(arc.archive_lines(cat))).collect()}
    a = audit["20240101-20240101.zip"]
    assert (a["header_style"], a["crlf"], a["lines"], a["comment_lines"], a["blank_lines"]) == ("comment", False, 9, 2, 1)
    assert (a["data_lines"], a["bad_lines"], a["junk_values"]) == (6, 3, 2)
    b = audit["20240102-20240102.zip"]
    assert (b["header_style"], b["crlf"], b["lines"], b["data_lines"], b["junk_values"]) == ("plain", True, 3, 2, 1)
    assert audit["20240103-20240103.zip"]["header_style"] == "none"


def test_parse_and_quarantine(landed):
    classified = arc.classify_lines(arc.archive_lines(arc.archive_catalog(landed)))
    obs = {(r["path"][-13:-4], r["line_no"]): r for r in arc.parse_observations(classified).collect()}
    first = obs[("-20240101", 3)]
    assert (first["STN"], first["ds"], first["y"], first["P"], first["U"]) == (101, datetime(2024, 1, 1, 0), 10.0, 1010.0, 80.0)
    assert obs[("-20240101", 4)]["y"] is None and obs[("-20240101", 4)]["Q"] is None
    assert obs[("-20240102", 3)]["U"] is None and obs[("-20240102", 3)]["RH"] == pytest.approx(999999.9)
    bad = sorted((r["line_no"], r["line"].strip()[:12]) for r in arc.quarantined_lines(classified).collect())
    assert [b[0] for b in bad] == [7, 8, 9]
    overlaps = arc.archive_overlaps(arc.parse_observations(classified)).collect()
    assert [(r["ds"].hour, r["copies"], r["archives"], r["agree"]) for r in overlaps] == [(2, 2, 2, False)]


def test_earlier_archive_wins_in_the_panel(landed):
    classified = arc.classify_lines(arc.archive_lines(arc.archive_catalog(landed)))
    obs = arc.parse_observations(classified)
    panel = {r["ds"].hour: r["y"] for r in station_panel(obs, order=F.struct("path", "line_no")).collect()}
    assert panel[2] == pytest.approx(12.0)
    assert panel[4] == pytest.approx(16.0)


def test_an_archive_without_text_keeps_its_row_and_spoils_no_other(spark, landed):
    empty = zipped("m.txt", "")
    more = spark.createDataFrame([("file:/landing/obs_103_20240101-20240101.zip", datetime(2024, 2, 1), len(empty), empty)], SCHEMA)
    archives = arc.archive_catalog(landed.union(more))
    lines = arc.classify_lines(arc.archive_lines(archives))
    rows = {r["path"][18:21]: r for r in arc.header_audit(archives, lines).where("path like '%_103_%' or path like '%_20240103-%'").collect()}
    assert len(rows) == 2 and rows["103"][1:] == ("none", False, 0, 0, 0, 0, 0, 0)
    assert arc.parse_observations(lines).count() == 6
