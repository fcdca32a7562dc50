"""Readers of raw files, structure checks, shortlists and jobs over one store, against values worked out otherwise."""

import itertools
import json
import math
import random

import numpy as np
import pytest

from chemsift import schemas
from chemsift.operators.composition import composition_energies
from chemsift.operators.geometry import close_contacts
from chemsift.operators.pareto import pareto_candidates
from chemsift.plans import collection
from chemsift.sources.files import read_result_folder, read_smiles_folder, small_files


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_list_files_with_all_kinds_of_line_breaks(spark, tmp_path):
    (tmp_path / "a b+c.smi").write_bytes("C\r\n\r\n CC \rCCC\n\n\tO \r\r\nN".encode())
    (tmp_path / "blank.smi").write_bytes(b"\n \r\n")
    (tmp_path / "z.smi").write_bytes(b"C\nC\n")
    assert rows(read_smiles_folder(spark, str(tmp_path)), "source_file", "line_number") == [
        ("a b+c.smi", 1, "C"), ("a b+c.smi", 3, "CC"), ("a b+c.smi", 4, "CCC"), ("a b+c.smi", 6, "O"), ("a b+c.smi", 8, "N"),
        ("z.smi", 1, "C"), ("z.smi", 2, "C")]


def test_line_numbers_go_on_where_a_large_file_is_split(spark, tmp_path):
    (tmp_path / "large.smi").write_text("".join(f"C{k}\n" if k % 3 else "\n" for k in range(1, 5001)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        found = rows(read_smiles_folder(spark, str(tmp_path)), "line_number")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == [("large.smi", k, f"C{k}") for k in range(1, 5001) if k % 3]


def document(job, status="COMPLETED", **more):
    return {"job_id": job, "status": status, "metadata": {"smiles": "C"}, "calculation": {"type": "dft"}} | more


def test_store_is_rebuilt_from_nested_folders(spark, tmp_path):
    files = {"1/a.json": json.dumps(document("a", "FAILED", metadata={"smiles": "first"}, properties={"x": 1}), indent=2),
             "2/a.json": json.dumps(document("a", properties={"x": 2.5, "y": {"value": "3", "units": "eV"}, "z": None})),
             "2/b.json": "\n" + json.dumps(document("b")) + "\n", "2/deep/c.json": "{broken", "2/d.json": json.dumps(document("d")) + " x"}
    for path, content in files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(content)
    assert rows(read_result_folder(spark, str(tmp_path)).select("path"), "path") == [(path,) for path in sorted(files)]
    found = collection.rebuild_store(spark, str(tmp_path)).select("id", "smiles", "status", "properties")
    assert rows(found, "id") == [("a", "first", "COMPLETED", 2), ("b", "C", "COMPLETED", 0)]


def atoms_frame(spark, atoms):
    return spark.createDataFrame(atoms, schemas.ATOMS)


def test_close_contacts_equal_all_pairs(spark):
    random.seed(4)
    atoms = [(m, k, 6, *(round(random.uniform(-2, 2), 2) for _ in range(3))) for m in ("A", "B") for k in range(150)]
    atoms += [("same", k, 1, 0.0 if k % 2 else -0.0, 1.0, 1.0) for k in range(5)] + [("far", 0, 1, 0.0, 0.0, 0.0), ("far", 1, 1, 0.5, 0.0, 0.0)]
    odd = [("same", 9, 1, None, 1.0, 1.0), ("same", 10, 1, math.nan, 1.0, 1.0), ("same", 11, 1, math.inf, 1.0, 1.0), atoms[0]]
    want = {}
    for (m, _, _, *p), (o, _, _, *q) in itertools.combinations(atoms, 2):
        distance = math.dist(np.float32(p).astype(float), np.float32(q).astype(float))
        if m == o and distance < 0.5:
            n, least = want.get(m, (0, 9.0))
            want[m] = (n + 1, min(least, distance))
    found = {m: (n, d) for m, n, d in rows(close_contacts(atoms_frame(spark, atoms + odd)), "smiles")}
    assert {m: n for m, (n, _) in found.items()} == {m: n for m, (n, _) in want.items()} and found["same"] == (10, 0.0)
    assert all(d == pytest.approx(want[m][1]) for m, (_, d) in found.items())
    assert close_contacts(atoms_frame(spark, [])).count() == 0


def properties(spark, values):
    flat = [(str(i), name, float(v), None) for i, row in values.items() for name, v in row.items()]
    return spark.createDataFrame(flat, schemas.CALC_PROPERTIES)


def test_pareto_candidates_equal_all_comparisons(spark):
    random.seed(5)
    values = {k: dict(total_energy=random.randint(0, 9), band_gap=random.randint(0, 9), formation_energy=random.randint(0, 9)) for k in range(400)}
    values[900] = {"total_energy": -99}  # no complete case

    def costs(row):
        return row["total_energy"], -row["band_gap"], row["formation_energy"]

    cases = {str(k): costs(v) for k, v in values.items() if len(v) == 3}
    want = sorted(k for k, a in cases.items() if not any(b != a and all(x <= y for x, y in zip(b, a)) for b in cases.values()))
    found = pareto_candidates(properties(spark, values))
    assert [r[0] for r in rows(found, "id")] == want
    assert pareto_candidates(properties(spark, {})).count() == 0


def test_composition_energies_equal_a_direct_fit(spark):
    random.seed(6)
    molecules = {f"M{k}": {1: 2 * (k % 5 + 1), 6: k % 5 + 1, 8: k % 3} for k in range(30)}  # hydrogen and carbon in one ratio only
    atoms = [(m, k, e, 0.0, 0.0, 0.0) for m, n in molecules.items() for k, e in enumerate(e for e, c in n.items() for _ in range(c))]
    atoms += [("odd", 0, 99, 0.0, 0.0, 0.0), ("odd", 1, 1, 0.0, 0.0, 0.0)]
    calcs = [(str(k), m, None, None, "dft", "COMPLETED", None, None) for k, m in enumerate([*molecules, "odd", "unknown"])]
    energies = {k: {"total_energy": random.uniform(-90, -10)} for k in range(32)}
    elements = spark.createDataFrame([(1, "H", 1.0), (6, "C", 12.0), (8, "O", 16.0)], schemas.ELEMENTS)
    found = composition_energies(spark.createDataFrame(calcs, schemas.CALCULATIONS), properties(spark, energies), atoms_frame(spark, atoms), elements)
    shares = np.array([[n[e] / sum(n.values()) for e in (1, 6, 8)] for n in molecules.values()])
    per_atom = np.array([np.float32(energies[k]["total_energy"]) / sum(n.values()) for k, n in enumerate(molecules.values())])
    fitted = shares @ np.linalg.lstsq(shares, per_atom, rcond=None)[0]
    got = {int(r.id): (r.energy_per_atom, r.fitted_per_atom) for r in found.collect()}
    assert sorted(got) == list(range(30))
    assert np.allclose([got[k] for k in range(30)], np.column_stack([per_atom, fitted]))


@pytest.fixture()
def small_folder(spark, tmp_path):
    """Three listed molecules, of which one has no structure, and the service's made-up answers."""
    tables = {
        "molecule_lines": [(0, "l", "A"), (1, "l", "B"), (2, "l", "bad"), (3, "l", "A"), (4, "l", "B")],
        "structures": [("A", "ia"), ("B", "ib")], "atoms": [("A", 0, 6, 0.0, 0.0, 0.0), ("B", 0, 8, 0.0, 0.0, 0.0)],
        "elements": [(6, "C", 12.0), (8, "O", 16.0)], "acks": [(0, "ja", None), (1, "jb", None), (2, "jx", None), (3, " ", None), (4, "jb", None)],
        "pending_queue": [(0, "old")], "result_files": [],
        "responses": [(0, "ja", None, json.dumps(document("ja", "RUNNING")), None), (1, "ja", None, json.dumps(document("ja", properties={"x": 1})), None),
                      (2, "old", None, json.dumps(document("old")), None), (3, "ja", None, None, "timeout")],
        "calculations": [("old", "A", None, None, "dft", "FAILED", None, None), ("b", "B", None, None, "dft", "RUNNING", None, None)],
        "calc_properties": []}
    for name, content in tables.items():
        spark.createDataFrame(content, schemas.TABLES[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_close_contacts_across_blocks_without_a_join_of_atoms(spark):
    random.seed(5)
    long = "C" * 200
    atoms = [(long, k, 6, *(random.uniform(-1, 1) for _ in range(3))) for k in range(600)]
    want = [d for (*_, a, b, c), (*_, x, y, z) in itertools.combinations(atoms, 2)
            if (d := math.dist(np.float32([a, b, c]).astype(float), np.float32([x, y, z]).astype(float))) < 0.04]
    found = close_contacts(atoms_frame(spark, atoms), 0.04)
    assert rows(found, "smiles") == [(long, len(want), pytest.approx(min(want)))] and len(want) > 3
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1  # that of the long SMILES


def small_campaign(spark, folder):
    """Tables of two listed molecules, of which one has a structure; the others are empty."""
    long = "C" * 100
    filled = {"molecule_lines": [(0, "f", long), (1, "f", "N"), (2, "f", long)], "structures": [(long, "i")], "elements": [(6, "C", 12.0)],
              "atoms": [(long, k, 6, float(k), 0.0, 0.0) for k in range(3)]}
    for name, schema in schemas.TABLES.items():
        spark.createDataFrame(filled.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return long


def test_small_files_share_tasks(spark, tmp_path):
    for k in range(200):
        (tmp_path / f"{k}.json").write_text("{}")
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    with small_files(spark):
        assert read_result_folder(spark, str(tmp_path)).rdd.getNumPartitions() <= 5
    assert spark.conf.get("spark.sql.files.openCostInBytes") == before
