"""Recovered polls, the audit of the store and the molecule registry, against values worked out by hand or plain Python."""

import json

from chemsift import schemas
from chemsift.operators import ingest
from chemsift.operators.audit import audit_store, recover_failed_polls
from chemsift.operators.registry import molecule_registry
from chemsift.plans import collection
from chemsift.sources.tables import Tables


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_failed_polls_are_left_out(spark):
    done, running, error = ('{"status": "%s"}' % s for s in ("COMPLETED", "RUNNING", "ERROR"))
    polls = [("later", [None, running, done]), ("open", [running, "{cut", running]), ("silent", [None]), ("service", [error, done]),
             ("fine", [done, None]), ("unqueued", [None, done])]
    log = [(job, body) for job, bodies in polls for body in bodies]
    responses = spark.createDataFrame([{"seq": k, "job_id": job, "body": body} for k, (job, body) in enumerate(log)], schemas.TABLES["responses"])
    queue = spark.createDataFrame([(k, job) for k, job in enumerate(["later", "later", "open", "silent", "service", "fine", None])],
                                  schemas.PENDING_QUEUE)
    assert rows(recover_failed_polls(queue, ingest.parse_responses(responses)), "job_id") == [
        ("later", 0, "RECOVERED", 2, "COMPLETED"), ("open", 4, "POLL_AGAIN", None, "RUNNING"), ("silent", 6, "POLL_AGAIN", None, None)]


def test_audit_finds_missing_outdated_and_different_results(spark):
    def file(job, k, **more):
        content = {"job_id": job, "status": "COMPLETED", "metadata": {"smiles": "C"}, "calculation": {"type": "dft"}} | more
        return {"path": f"{k}.json", "content": json.dumps(content)}

    files = [file("same", 1, properties={"x": 0.1, "y": {"value": 2, "units": "eV"}}), file("missing", 2), file("outdated", 3, status="RUNNING"),
             file("outdated", 4), file("twice", 5, properties={"x": 1}), {"path": "6.json", "content": "{broken"}]
    docs = ingest.file_documents(spark.createDataFrame([files[0], *files], schemas.TABLES["result_files"]))
    calcs = spark.createDataFrame([{"id": job, "status": status} for job, status in (
        ("same", "COMPLETED"), ("outdated", "COMPLETED"), ("outdated", "RUNNING"), ("twice", "COMPLETED"), ("other", None))], schemas.CALCULATIONS)
    props = spark.createDataFrame([{"calculation_id": job, "property_name": name, "property_value": value, "units": units} for job, name, value, units in (
        ("same", "x", 0.1, None), ("same", "y", 2.0, "eV"), ("twice", "x", 1.0, None), ("twice", "x", 1.0, None), ("other", "x", 1.0, None))],
        schemas.CALC_PROPERTIES)
    assert rows(audit_store(docs, calcs, props), "job_id") == [
        ("missing", "2.json", True, False, False), ("outdated", "4.json", False, True, False), ("twice", "5.json", False, False, True)]


def test_spellings_linked_by_a_chain_are_one_molecule(spark, tmp_path):
    chain = [(f"s{k:02}", f"i{(k + side) // 2}") for k in range(20) for side in (0, 1)]
    structures = spark.createDataFrame([*chain, ("alone", None), ("alone", " "), (" ", "i1"), (None, "i2"), ("b", "own"), ("a", "own")],
                                       "smiles string, inchi string")
    calcs = spark.createDataFrame([{"id": i, "smiles": s, "inchi": n} for i, s, n in (
        ("1", "s03", None), ("1", "s07", None), ("2", "s19", None), (None, "s01", None), ("3", "new", "own"))], schemas.CALCULATIONS)
    expected = [(f"s{k:02}", "s00", 20, 2) for k in range(20)] + [("alone", "alone", 1, 0)] + [(s, "a", 3, 1) for s in ("a", "b", "new")]
    assert rows(molecule_registry(structures, calcs, str(tmp_path)), "smiles") == sorted(expected)
