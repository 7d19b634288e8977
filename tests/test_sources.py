"""Text export ingest and CSV reading (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

from roadpulse.schema import INCIDENT_EXPORT
from roadpulse.plans import jobs
from roadpulse.sources.export import ingest_incident_export, read_incident_csv
from roadpulse.sources.store import latest_versions
from tests.builders import T0, incident, store

UTC = dt.timezone.utc


def _export_row(**values):
    row = {f.name: None for f in INCIDENT_EXPORT.fields}
    row.update(values)
    return tuple(row[f.name] for f in INCIDENT_EXPORT.fields)


def test_export_typing_and_quarantine(spark):
    rows = [
        _export_row(incident_id=" 42 ", start_datetime="2024-01-01 10:00:00+05:30", closed_datetime="2024-01-01T10:00:00Z",
                    resolved_datetime="2024-01-01T10:00:00.5", modified_datetime="junk", requires_road_closure=" Yes ",
                    latitude="12.5", longitude="79.0.12", event_cause="NA", corridor=" Ring ", reporter_name="Made Up Name",
                    reporter_phone="000-0000", source_file="a.csv", line_no=1),
        _export_row(incident_id="NULL", source_file="a.csv", line_no=2),
        _export_row(incident_id="ID-7", source_file="a.csv", line_no=3),
        _export_row(incident_id="99999999999999999999", source_file="a.csv", line_no=4),
        _export_row(incident_id="42", requires_road_closure="0", latitude="N/A", longitude=".5",
                    start_datetime="2024-02-30 10:00:00", source_file="b.csv", line_no=1),
    ]
    df = spark.createDataFrame(rows, INCIDENT_EXPORT)
    accepted, quarantined = ingest_incident_export(df)
    assert "reporter_name" not in accepted.columns and "reporter_phone" not in accepted.columns
    got = {(r["source_file"], r["line_no"]): r for r in accepted.collect()}
    assert set(got) == {("a.csv", 1), ("b.csv", 1)}
    first = got[("a.csv", 1)]
    assert first["incident_id"] == 42 and first["event_cause"] is None and first["corridor"] == " Ring "
    assert first["start_datetime"] == dt.datetime(2024, 1, 1, 4, 30)
    assert first["closed_datetime"] == dt.datetime(2024, 1, 1, 10, 0)
    assert first["resolved_datetime"] == dt.datetime(2024, 1, 1, 10, 0, 0, 500000)
    assert first["modified_datetime"] is None
    assert first["requires_road_closure"] is True and first["latitude"] == 12.5 and first["longitude"] is None
    second = got[("b.csv", 1)]
    assert second["requires_road_closure"] is False and second["latitude"] is None and second["longitude"] == 0.5
    assert second["start_datetime"] is None
    reasons = {r["line_no"]: r["reason"] for r in quarantined.collect()}
    assert reasons == {2: "missing incident_id", 3: "non-numeric incident_id", 4: "incident_id out of range"}


def test_csv_reads_by_name_with_quoted_commas(spark, scratch):
    path = os.path.join(scratch, "export.csv")
    with open(path, "w") as f:
        f.write('extra,address,incident_id,event_cause,reporter_name\n')
        f.write('x,"12, Main Road, City",5,accident,Made Up\n')
        f.write('y,NULL,6,NULL,Made Up\n')
    rows = sorted(read_incident_csv(spark, path).collect(), key=lambda r: r["line_no"])
    assert [(r["incident_id"], r["address"], r["line_no"]) for r in rows] == [("5", "12, Main Road, City", 1), ("6", "NULL", 2)]
    accepted, _ = ingest_incident_export(read_incident_csv(spark, path))
    typed = sorted(accepted.collect(), key=lambda r: r["incident_id"])
    assert typed[1]["address"] is None and typed[1]["event_cause"] is None


def test_store_keeps_latest_version(spark):
    later = T0 + dt.timedelta(days=1)
    rows = [incident(1, event_cause="a"), incident(1, event_cause="b", ingested_at=later), incident(1, event_cause="b", ingested_at=later),
            incident(2, event_cause="c")]
    out = {r["incident_id"]: r for r in latest_versions(store(spark, rows)).collect()}
    assert out[1]["event_cause"] == "b" and out[2]["event_cause"] == "c" and len(out) == 2


def test_csv_files_with_other_column_orders(spark, scratch):
    with open(f"{scratch}/a.csv", "w") as a, open(f"{scratch}/b.csv", "w") as b:
        a.write('incident_id,event_cause,corridor\n1,debris,"Ring, North"\n2,,Hill\n')
        b.write("corridor,other,event_cause,incident_id\nLake,x,accident,3\n")
    rows = read_incident_csv(spark, scratch).orderBy("incident_id").collect()
    assert [(r.incident_id, r.event_cause, r.corridor, r.line_no, r.zone) for r in rows] == [
        ("1", "debris", "Ring, North", 1, None), ("2", None, "Hill", 2, None), ("3", "accident", "Lake", 1, None)
    ]


def test_csv_with_very_many_columns(spark, scratch):
    path, out = os.path.join(scratch, "wide"), os.path.join(scratch, "out")
    os.makedirs(path)
    with open(f"{path}/wide.csv", "w") as f:
        f.write(",".join(f"extra{i}" for i in range(90)) + ",incident_id,event_cause\n")
        f.write("x," * 90 + "7,debris\n" + "x," * 90 + "none,fog\n")
    assert [(r.incident_id, r.event_cause) for r in jobs.ingest_incident_csv(spark, path, out).collect()] == [(7, "debris")]
    assert [(r.line_no, r.reason) for r in spark.read.parquet(f"{out}/quarantine").collect()] == [(2, "non-numeric incident_id")]
