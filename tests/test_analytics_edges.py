"""Edge cases of the store reports on small made-up tables."""
import datetime as dt
import math

from chemsift import schemas
from chemsift.operators import analytics as A
from chemsift.operators import correlation as C

T0 = dt.datetime(2026, 1, 1)


def _props(spark, rows):
    return spark.createDataFrame(rows, schemas.CALC_PROPERTIES)


def _calcs(spark, rows):
    return spark.createDataFrame(rows, schemas.CALCULATIONS)


def test_stats_of_missing_and_single(spark):
    p = _props(spark, [("1", "g", 2.0, None), ("2", "g", float("nan"), None), ("3", "g", None, None)])
    r = A.property_stats(p, "g").first()
    assert (r["count"], r["min"], r["max"], r["mean"], r["stddev"]) == (3, 2.0, 2.0, 2.0, None)
    r = A.property_stats(p, "absent").first()
    assert r["count"] == 0 and r["min"] is None


def test_histogram_constant_values(spark):
    p = _props(spark, [("1", "g", 1.0, None), ("2", "g", 1.0, None), ("3", "g", float("nan"), None)])
    rows = A.property_histogram(spark, p, "g", bins=30).collect()
    assert len(rows) == 30 and sum(r["count"] for r in rows) == 2
    assert rows[15]["count"] == 2 and rows[0]["bin_lo"] == 0.5 and math.isclose(rows[29]["bin_hi"], 1.5)
    assert A.property_histogram(spark, p, "none").count() == 0


def test_histogram_max_in_last_bin(spark):
    p = _props(spark, [(str(i), "g", float(i), None) for i in range(11)])
    rows = A.property_histogram(spark, p, "g", bins=5).collect()
    assert [r["count"] for r in rows] == [2, 2, 2, 2, 3]


def test_top_k_missing_last_and_ties(spark):
    c = _calcs(spark, [(i, "S", None, "F", "dft", "COMPLETED", T0, T0) for i in ["a", "b", "c", "d"]])
    p = _props(spark, [("a", "g", float("nan"), None), ("b", "g", 1.0, None), ("c", "g", 1.0, None),
                       ("d", "g", None, None), ("zz", "g", 9.0, None)])
    assert [r.id for r in A.highest_values(c, p, "g", 5).collect()] == ["b", "c", "a", "d"]
    assert [r.id for r in A.lowest_values(c, p, "g", 2).collect()] == ["b", "c"]


def test_threshold_is_32_bit_and_excludes_nan(spark):
    c = _calcs(spark, [("a", "S", None, "F", "dft", "COMPLETED", T0, T0), ("b", "S", None, "F", "dft", None, T0, T0)])
    p = _props(spark, [("a", "g", 0.1, None), ("b", "g", float("nan"), None)])
    assert A.screen_by_threshold(c, p, "g", 0.1).count() == 0
    assert A.screen_by_threshold(c, p, "g", 0.09).count() == 1


def test_correlation_constant_column_is_null(spark):
    rows = []
    for i in range(5):
        rows += [(str(i), "x", float(i), None), (str(i), "y", 2.0 * i, None), (str(i), "k", 7.0, None)]
    p = _props(spark, rows)
    got = {(r.prop1, r.prop2): r.corr for r in C.correlation_matrix(p, ["x", "y", "k"]).collect()}
    assert math.isclose(got[("x", "y")], 1.0) and got[("x", "k")] is None and got[("k", "k")] is None
    assert got[("x", "x")] == 1.0 and got[("x", "y")] == got[("y", "x")]
    top = C.top_correlations(p, ["x", "y", "k"]).collect()
    assert [(r.rank, r.prop1, r.prop2) for r in top] == [(1, "x", "y"), (2, "x", "k"), (3, "y", "k")]


def test_matrix_refuses_colliding_names(spark):
    import pytest
    with pytest.raises(ValueError):
        C.property_matrix(_props(spark, []), ["a/b", "a_b"])


def test_nest_completed_keeps_greatest(spark):
    c = _calcs(spark, [("a", "S", None, "F", "dft", "COMPLETED", T0, T0), ("b", "S", None, "F", "dft", "COMPLETED", T0, T0),
                       ("c", "S", None, "F", "dft", "FAILED", T0, T0)])
    p = _props(spark, [("a", "g", 1.0, "eV"), ("a", "g", float("nan"), None), ("a", "h", None, None),
                       ("a", "h", 2.0, None), ("c", "g", 1.0, None)])
    got = {r.id: r.properties for r in A.nest_completed(c, p).collect()}
    assert set(got) == {"a", "b"} and got["b"] == {}
    assert math.isnan(got["a"]["g"]["value"]) and got["a"]["h"]["value"] == 2.0


def test_store_dedup_is_idempotent(spark, sf_dir):
    from chemsift.sources.tables import Tables
    d = A.store_dedup(Tables(spark, sf_dir).calculations)
    again = A.store_dedup(d)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, d.collect()), key=repr)


def test_status_laws(spark, sf_dir):
    from chemsift.sources.tables import Tables
    calcs = Tables(spark, sf_dir).calculations
    shares = A.status_shares(calcs).collect()
    assert sum(r["count"] for r in shares) == shares[0]["total"]
    assert math.isclose(sum(r["percent"] for r in shares), 100.0)
    by_type = A.status_by_type(calcs).collect()
    assert sum(r["count"] for r in by_type) == shares[0]["total"]


def test_approx_distinct_within_bound(spark, sf_dir):
    from pyspark.sql import functions as F

    from chemsift.sources.tables import Tables
    calcs = Tables(spark, sf_dir).calculations
    exact = {r[0]: r[1] for r in calcs.groupBy("calculation_type").agg(F.countDistinct("smiles")).collect()}
    for r in A.approx_distinct_molecules(calcs).collect():
        e = exact[r.calculation_type]
        assert r.molecules == e if e < 100 else abs(r.molecules - e) <= 0.05 * e


def test_approx_quantiles_rank_error(spark, sf_dir):
    from chemsift.sources.tables import Tables
    props = Tables(spark, sf_dir).calc_properties
    values = {}
    for r in props.collect():
        v = r.property_value
        if v is not None and not math.isnan(v):
            values.setdefault(r.property_name, []).append(float(v))
    for r in A.approx_property_quantiles(props).collect():
        vs = sorted(values[r.property_name])
        n = len(vs)
        ranks = [i + 1 for i, v in enumerate(vs) if v == r.value]
        assert any(abs(k - r.q * n) <= 0.001 * n + 1 for k in ranks)
