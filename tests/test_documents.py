"""Parsing of result documents, on made-up response bodies (invented for these tests)."""
import datetime as dt

import pytest

from chemsift import schemas
from chemsift.operators import ingest as I


def _responses(spark, bodies, transport=None):
    rows = [(i, f"job-{i}", dt.datetime(2026, 1, 1, 0, i), b, (transport or {}).get(i)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.RESPONSES)


def _doc(props, job="j1", status="COMPLETED"):
    import json
    return json.dumps({"job_id": job, "status": status, "submission_time": "2025-01-02 03:04:05",
                       "completion_time": "2025-01-02 03:09:00",
                       "metadata": {"smiles": "B(=O)N(B(=O))B(=O)", "inchi": None, "formula": "B3NO3"},
                       "calculation": {"type": "dft"}, "properties": props})


def test_classify_statuses(spark):
    bodies = ['{"job_id": "a", "status": "COMPLETED"}', '{"job_id": "a", "status": "completed"}',
              '{"job_id": "a"}', '{"job_id": "a", "status": null}', '{"job_id": "a", "status": "RUNNING"',
              '', '{"job_id": "a", "status": "FAILED", "x": NaN}', '{"status": "A", "status": "ERROR"}', None]
    df = _responses(spark, bodies, transport={8: "connection reset"})
    got = {r.seq: (r.status, r.terminal, r.error) for r in I.classify_responses(df).collect()}
    assert got[0] == ("COMPLETED", True, None)
    assert got[1] == ("completed", False, None)
    assert got[2] == ("UNKNOWN", False, None)
    assert got[3] == (None, False, None)
    assert got[4][0:2] == ("ERROR", True) and got[4][2]
    assert got[5][0:2] == ("ERROR", True)
    assert got[6] == ("FAILED", True, None)
    assert got[7] == ("ERROR", True, None)
    assert got[8] == ("ERROR", True, "connection reset")


def test_property_shapes(spark):
    props = {"a": {"value": 1.5, "units": "eV"}, "b": {"value": "4.5"}, "c": {"value": None}, "d": 2,
             "e": True, "f": "3.5", "g": None, "h": [1], "i": {"units": "eV"}, "k": {"value": False, "units": 3}}
    docs = I.response_documents(I.parse_responses(_responses(spark, [_doc(props)])))
    loose = {r.property_name: (r.property_value, r.units) for r in I.explode_properties(docs).collect()}
    strict = {r.property_name: (r.property_value, r.units) for r in I.explode_properties(docs, True).collect()}
    assert loose == {"a": (1.5, "eV"), "b": (4.5, None), "c": (None, None), "d": (2.0, None), "e": (1.0, None),
                     "k": (0.0, None)}
    assert strict == {"a": (1.5, "eV"), "b": (4.5, None), "c": (None, None), "k": (0.0, None)}
    assert set(strict) <= set(loose)


@pytest.mark.parametrize("props,reason", [({"x": {"value": [1]}}, "bad_value"), ({"x": {"value": "abc"}}, "bad_value"),
                                          ({"x": {"value": {"a": 1}}}, "bad_value")])
def test_bad_value_rejects_whole_document(spark, props, reason):
    parsed = I.parse_responses(_responses(spark, [_doc({"ok": 1.0, **props})]))
    assert [r.reason for r in I.document_rejects(parsed).collect()] == [reason]
    docs = I.response_documents(parsed)
    assert I.explode_properties(docs).count() == 0
    assert I.flatten_calculations(docs).count() == 0


def test_reject_reasons_in_order(spark):
    bodies = ['{"job_id": "a", "status": "COMPLETED", "v": NaN}', '{"job_id": "a", "job_id": "b"}',
              '{"status": "COMPLETED"}', '{"job_id": "", "status": "COMPLETED"}',
              '{"job_id": "a", "completion_time": "yesterday"}', '{"job_id": "a", "completion_time": 5}',
              '{"job_id": "a", "completion_time": "2026-01-02T03:04:05.5+02:00"}']
    got = {r.seq: r.reason for r in I.document_rejects(I.parse_responses(_responses(spark, bodies))).collect()}
    assert got == {0: "not_json", 1: "not_json", 2: "no_job_id", 3: "no_job_id", 4: "bad_time", 5: "bad_time"}


def test_times_keep_written_clock(spark):
    bodies = [_doc({}).replace("2025-01-02 03:09:00", t) for t in
              ["2026-06-04T23:11:43.284846Z", "2026-06-16T23:38:10+02:00", "2026-06-17 08:02:55"]]
    flat = I.flatten_calculations(I.response_documents(I.parse_responses(_responses(spark, bodies))))
    got = sorted(r.completion_time for r in flat.collect())
    assert got == [dt.datetime(2026, 6, 4, 23, 11, 43, 284846), dt.datetime(2026, 6, 16, 23, 38, 10),
                   dt.datetime(2026, 6, 17, 8, 2, 55)]


def test_failure_becomes_error_row(spark):
    df = _responses(spark, [None, '{"job_id": "x", "status": "COMP'], transport={0: "timeout"})
    rows = sorted(I.flatten_calculations(I.response_documents(I.parse_responses(df))).collect())
    assert [(r.id, r.status, r.smiles) for r in rows] == [("job-0", "ERROR", None), ("job-1", "ERROR", None)]
