"""Request preparation on made-up SMILES lists and atoms."""
import datetime as dt

from pyspark.sql import functions as F

from chemsift import schemas
from chemsift.operators import prepare as P

# The four sample molecules of a screening list, with their heavy atoms (no hydrogens).
SAMPLES = {
    "B(F)(F)N(B(F)(F))B(F)(F)": ("B3F6N", [5, 9, 9, 7, 5, 9, 9, 5, 9, 9]),
    "B(F)(F)N(B(F)(F))B(=O)": ("B3F4NO", [5, 9, 9, 7, 5, 9, 9, 5, 8]),
    "B(F)(F)N(B(=O))B(=O)": ("B3F2NO2", [5, 9, 9, 7, 5, 8, 5, 8]),
    "B(=O)N(B(=O))B(=O)": ("B3NO3", [5, 8, 7, 5, 8, 5, 8]),
}
ELEMENTS = [(1, "H", 1.008), (5, "B", 10.81), (6, "C", 12.011), (7, "N", 14.007), (8, "O", 15.999),
            (9, "F", 18.998), (17, "Cl", 35.45), (35, "Br", 79.904)]


def _atoms(spark, mols):
    rows = []
    for smi, numbers in mols.items():
        for i, z in reversed(list(enumerate(numbers))):
            rows.append((smi, i, z, float(i), 0.0, None if z == 0 else 1.0))
    return spark.createDataFrame(rows, schemas.ATOMS)


def test_formulas_of_samples(spark):
    atoms = _atoms(spark, {k: v[1] for k, v in SAMPLES.items()})
    got = {r.smiles: r.formula for r in P.molecular_formula(atoms, spark.createDataFrame(ELEMENTS, schemas.ELEMENTS)).collect()}
    assert got == {k: v[0] for k, v in SAMPLES.items()}


def test_hill_order_and_unknown_atoms(spark):
    el = spark.createDataFrame(ELEMENTS, schemas.ELEMENTS)
    atoms = _atoms(spark, {"m1": [6, 1, 1, 17, 35, 9, 1, 6], "m2": [1, 35, 1, 8], "m3": [0, None]})
    got = {r.smiles: (r.formula, r.atom_count, r.skipped_atoms) for r in P.molecular_formula(atoms, el).collect()}
    assert got == {"m1": ("C2H3BrClF", 8, 0), "m2": ("BrH2O", 4, 0), "m3": ("", 2, 2)}


def test_assemble_keeps_atom_order_over_chunks(spark):
    el = spark.createDataFrame(ELEMENTS, schemas.ELEMENTS)
    big = [6] * (P.ATOM_CHUNK * 2 + 5)
    atoms = _atoms(spark, {"big": big, "tiny": [1, 0]})
    rows = {r.smiles: r for r in P.assemble_molecules(atoms.unionByName(atoms.limit(3)), el).collect()}
    assert rows["big"].atom_count == len(big)
    assert [p[0] for p in rows["big"].positions] == [float(i) for i in range(len(big))]
    assert rows["tiny"].symbols == ["H", None] and rows["tiny"].positions[1] is None


def test_read_list_and_batches(spark):
    # A made-up list file: blank line, tab and no-break-space padding, CRLF ending and a repeat.
    lines = ["B(=O)N(B(=O))B(=O)", "   ", "\tB(F)(F)N(B(=O))B(=O)\r", " B(F)(F)N(B(F)(F))B(=O) ",
             "B(=O)N(B(=O))B(=O)", ""]
    df = spark.createDataFrame([(i, "f.smi", s) for i, s in enumerate(lines)], schemas.MOLECULE_LINES)
    mols = P.read_molecule_list(df)
    assert [r.smiles for r in mols.orderBy("seq").collect()] == [
        "B(=O)N(B(=O))B(=O)", "B(F)(F)N(B(=O))B(=O)", "B(F)(F)N(B(F)(F))B(=O)", "B(=O)N(B(=O))B(=O)"]
    assert [r.batch for r in P.assign_batches(mols, 3).orderBy("seq").collect()] == [1, 1, 1, 2]


def test_request_json_shapes(spark):
    el = spark.createDataFrame(ELEMENTS, schemas.ELEMENTS)
    atoms = _atoms(spark, {"B(=O)N(B(=O))B(=O)": SAMPLES["B(=O)N(B(=O))B(=O)"][1]})
    lines = spark.createDataFrame([(0, "f", "B(=O)N(B(=O))B(=O)"), (1, "f", "C")], schemas.MOLECULE_LINES)
    st = spark.createDataFrame([("B(=O)N(B(=O))B(=O)", None), ("B(=O)N(B(=O))B(=O)", None)], schemas.STRUCTURES)
    import json
    rows = {r.seq: r for r in P.submit_requests(lines, st, atoms, el, 10, "md").collect()}
    assert rows[1].accepted is False and rows[1].request_json is None
    doc = json.loads(rows[0].request_json)
    assert doc["molecule"]["lattice"] is None and doc["metadata"]["inchi"] is None
    assert doc["calculation"] == {"type": "md", "parameters": {"ensemble": "NVT", "temperature": 300.0,
                                                                "steps": 1000, "timestep": 1.0}}
    assert len(doc["molecule"]["elements"]) == 7


def test_record_submissions_truncates_and_skips_refused(spark):
    el = spark.createDataFrame(ELEMENTS, schemas.ELEMENTS)
    lines = spark.createDataFrame([(0, "f", "A"), (1, "f", "B"), (2, "f", "A")], schemas.MOLECULE_LINES)
    st = spark.createDataFrame([("A", "i")], schemas.STRUCTURES)
    acks = spark.createDataFrame([(0, "j0", dt.datetime(2026, 1, 1, 0, 0, 1, 999999)), (1, "j1", dt.datetime(2026, 1, 1)),
                                  (2, "  ", dt.datetime(2026, 1, 1))], schemas.ACKS)
    rows = P.record_submissions(lines, st, _atoms(spark, {}) if False else spark.createDataFrame([], schemas.ATOMS),
                                el, acks).collect()
    assert [(r.id, r.status, r.submission_time, r.formula) for r in rows] == [
        ("j0", "SUBMITTED", dt.datetime(2026, 1, 1, 0, 0, 1), None)]


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_requests_of_a_large_molecule_are_put_together_last(spark):
    el = spark.createDataFrame(ELEMENTS, schemas.ELEMENTS)
    long, n = "C" * 300, P.ATOM_CHUNK + 3
    atoms = _atoms(spark, {long: [6] * n, "O": [8]})
    mols = spark.createDataFrame([(0, "f", long), (1, "f", "O"), (2, "f", long), (2, "f", long), (3, "f", "N")], schemas.MOLECULE_LINES).withColumnRenamed("line", "smiles")
    st = spark.createDataFrame([(long, "i"), ("O", None), ("N", None)], schemas.STRUCTURES)
    reqs = P.build_requests(mols, st, atoms, el)
    got = [(r.seq, r.smiles, len(r.elements), [p[0] for p in r.positions] == list(range(len(r.positions))), r.formula) for r in reqs.orderBy("seq").collect()]
    assert got == [(0, long, n, True, f"C{n}"), (1, "O", 1, True, "O"), (2, long, n, True, f"C{n}"), (2, long, n, True, f"C{n}"), (3, "N", 0, True, None)]
    plan = _plan(reqs)
    assert plan.index("Aggregate") < plan.index("Join")  # no join gets whole molecules


def test_request_text_is_put_together_last(spark):
    import json
    el = spark.createDataFrame(ELEMENTS, schemas.ELEMENTS)
    n = P.ATOM_CHUNK + 3
    lines = spark.createDataFrame([(0, "f", "big"), (1, "f", "none")], schemas.MOLECULE_LINES)
    st = spark.createDataFrame([("big", "i"), ("none", None)], schemas.STRUCTURES)
    docs = P.submit_requests(lines, st, _atoms(spark, {"big": [6] * (n - 1) + [0]}), el)
    big, none = [json.loads(r.request_json) for r in docs.orderBy("seq").collect()]
    assert big["molecule"] == {"elements": ["C"] * (n - 1) + [None], "positions": [[float(i), 0.0, 1.0] for i in range(n - 1)] + [None], "lattice": None}
    assert none["molecule"] == {"elements": [], "positions": [], "lattice": None}
    plan = _plan(docs)
    assert plan.index("Aggregate") < plan.index("Join")


def test_atoms_of_long_smiles_have_short_keys(spark):
    el = spark.createDataFrame(ELEMENTS, schemas.ELEMENTS)
    names = ["C" * 63, "C" * 64, "C" * 1000, "C" * 999 + "N"]
    atoms = _atoms(spark, {s: [6] * (k + 1) for k, s in enumerate(names)})
    assert {len(r.molecule) for r in P.distinct_atoms(atoms).collect()} == {63, 64}
    calcs = spark.createDataFrame([(str(k), s, None, "C4", "dft", None, None, None) for k, s in enumerate(names)], schemas.CALCULATIONS)
    got = {(r.id, r.smiles, r.atoms_formula) for r in P.formula_mismatch(calcs, atoms, el).collect()}
    assert got == {("0", names[0], "C"), ("1", names[1], "C2"), ("2", names[2], "C3")}
    assert {r.smiles for r in P.assemble_molecules(atoms, el).collect()} == set(names)


def test_many_atoms_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(P, "ATOMS_TOGETHER", 10)
    el = spark.createDataFrame(ELEMENTS, schemas.ELEMENTS)
    atoms = _atoms(spark, {f"m{k}": [6, 1, 1, 1, 1] for k in range(200)})
    assert P.distinct_atoms(atoms).rdd.getNumPartitions() == 101
    calcs = spark.createDataFrame([(str(k), f"m{k}", None, "CH4" if k else "C", "dft", None, None, None) for k in range(200)], schemas.CALCULATIONS)
    wrong = P.formula_mismatch(calcs, atoms, el)
    assert [tuple(r) for r in wrong.collect()] == [("0", "m0", "C", "CH4")]
    lines = spark.createDataFrame([(0, "f", "m0")], schemas.MOLECULE_LINES)
    requests = P.build_requests(P.read_molecule_list(lines), spark.createDataFrame([("m0", "i")], schemas.STRUCTURES), atoms, el)
    assert [r.elements for r in requests.collect()] == [["C", "H", "H", "H", "H"]]
    for df in (wrong, requests):
        assert {line.rsplit(", ", 1)[1] for line in _plan(df).splitlines() if "RepartitionByExpression" in line} == {"101"}
