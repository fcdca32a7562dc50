"""Upsert, replace and insert-only rules on made-up documents."""
import datetime as dt
import json

from chemsift import schemas
from chemsift.operators import ingest as I

T0 = dt.datetime(2026, 1, 1)


def _body(job, status, formula, props=None, completion="2026-01-02 00:00:00"):
    d = {"job_id": job, "status": status, "completion_time": completion, "metadata": {"formula": formula}}
    if props is not None:
        d["properties"] = props
    return json.dumps(d)


def _apply(spark, calcs_rows, props_rows, bodies):
    calcs = spark.createDataFrame(calcs_rows, schemas.CALCULATIONS)
    props = spark.createDataFrame(props_rows, schemas.CALC_PROPERTIES)
    resp = spark.createDataFrame([(i, "q", T0, b, None) for i, b in enumerate(bodies)], schemas.RESPONSES)
    docs = I.response_documents(I.parse_responses(resp))
    flat = I.flatten_calculations(docs)
    return (I.upsert_calculations(calcs, flat), I.replace_properties(props, flat, I.explode_properties(docs)),
            docs, calcs, props, flat)


def _calc(id_, formula, status):
    return (id_, "S", None, formula, "dft", status, T0, None)




def test_upsert_rules(spark):
    calcs = [_calc("1", "F-old", "SUBMITTED"), _calc("1", "F-old", "RUNNING"), _calc(None, "F-null", "SUBMITTED")]
    props = [("1", "a", 1.0, None), ("1", "b", 2.0, None), (None, "a", 3.0, None), ("9", "z", 1.0, None)]
    bodies = [_body("1", "COMPLETED", "F-new", {"b": 5.0, "c": 6.0}),
              _body("2", "COMPLETED", "F2-first", {"x": 1.0}),
              _body("2", "FAILED", "F2-last", None, completion=None)]
    new_calcs, new_props, *_ = _apply(spark, calcs, props, bodies)
    rows = sorted(new_calcs.collect(), key=lambda r: (r.id is None, r.id or ""))
    assert [(r.id, r.formula, r.status) for r in rows] == [
        ("1", "F-old", "COMPLETED"), ("1", "F-old", "COMPLETED"), ("2", "F2-first", "FAILED"), (None, "F-null", "SUBMITTED")]
    assert rows[2].completion_time is None
    got = sorted((r.calculation_id or "", r.property_name, r.property_value) for r in new_props.collect())
    assert got == [("", "a", 3.0), ("1", "b", 5.0), ("1", "c", 6.0), ("9", "z", 1.0)]


def test_upsert_is_idempotent(spark):
    calcs = [_calc("1", "F", "SUBMITTED")]
    bodies = [_body("1", "COMPLETED", "G", {"b": 5.0}), _body("3", "ERROR", "H", {})]
    new_calcs, new_props, docs, _, _, flat = _apply(spark, calcs, [], bodies)
    again = I.upsert_calculations(new_calcs, flat)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, new_calcs.collect()), key=repr)
    again_p = I.replace_properties(new_props.select("calculation_id", "property_name",
                                                    new_props.property_value.cast("float").alias("property_value"),
                                                    "units"), flat, I.explode_properties(docs))
    assert sorted(map(tuple, again_p.collect()), key=repr) == sorted(map(tuple, new_props.collect()), key=repr)


def test_insert_only_first_wins(spark):
    calcs = [_calc("1", "F", "COMPLETED")]
    bodies = [_body("1", "COMPLETED", "X", {"a": {"value": 1.0}}), _body("2", "COMPLETED", "first", {"a": {"value": 2.0}, "b": 3}),
              _body("2", "COMPLETED", "second", {"a": {"value": 4.0}})]
    _, _, docs, calcs_df, _, flat = _apply(spark, calcs, [], bodies)
    inserted, added = I.append_results(calcs_df, flat, I.explode_properties(docs, strict=True))
    assert [(r.id, r.formula) for r in inserted.collect()] == [("2", "first")]
    assert [(r.calculation_id, r.property_name, r.property_value) for r in added.collect()] == [("2", "a", 2.0)]
