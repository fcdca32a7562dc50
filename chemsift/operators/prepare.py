"""Request preparation: SMILES lists, prepared structures and atoms into calculation requests.

The chemistry (SMILES parsing, 3D embedding, InChI) runs upstream; its results
arrive as the ``structures`` (smiles, inchi) and ``atoms`` (one row per atom,
hydrogens included) tables.  Everything here is joins and aggregations over
them.  ``elements`` is the periodic-table lookup; its size is bounded by the
number of chemical elements, so it is the one side that is always broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chemsift.functions.times import truncated
from chemsift.functions.status import is_failure, is_terminal
from chemsift.functions.text import strip_unicode
from chemsift.functions.values import float_threshold, usable
from chemsift.operators.analytics import store_dedup
from chemsift.operators.ordering import dense_index

# Fixed request parameters per calculation type, as the simulation service expects them.
DFT_PARAMETERS = {"functional": "PBE", "basis_set": "def2-SVP", "task": "single_point"}
MD_PARAMETERS = {"ensemble": "NVT", "temperature": 300.0, "steps": 1000, "timestep": 1.0}

# Atoms are assembled in chunks of this many consecutive atom indices, so a
# very large molecule is sorted by many tasks before its chunks are joined.
ATOM_CHUNK = 4096

# Atoms dealt to one task on average; more would take too much of its memory at once.
ATOMS_TOGETHER = 1 << 18

# A SMILES of at least this many bytes is replaced by its digest in keys; digests have as many.
LONG_SMILES = 64


def read_molecule_list(lines: DataFrame) -> DataFrame:
    """One molecule per non-blank line, trimmed of Unicode white space; duplicates and order kept."""
    s = strip_unicode(F.col("line"))
    return lines.select("seq", "source_file", s.alias("smiles")).filter(F.length("smiles") > 0)


def assign_batches(mols: DataFrame, size: int = 10) -> DataFrame:
    """Consecutive batches of ``size`` per source file, numbered from 1, in seq order."""
    if size < 1:
        raise ValueError("batch size must be at least 1")
    idx = dense_index(mols, "seq", ["source_file"], name="index")
    return idx.select("seq", "source_file", "smiles", "index",
                      (F.floor(F.col("index") / F.lit(size)) + 1).cast("long").alias("batch"))


def _distinct_structures(structures: DataFrame) -> DataFrame:
    # Rows with equal smiles are exact copies, so one per smiles is enough.
    return structures.filter(F.col("smiles").isNotNull()).dropDuplicates(["smiles"])


def split_prepared(mols: DataFrame, structures: DataFrame) -> DataFrame:
    """Every listed molecule with ``accepted`` (it has a structure) and the structure's InChI."""
    s = _distinct_structures(structures).select("smiles", "inchi", F.lit(True).alias("_found"))
    return (mols.join(s, "smiles", "left")
            .select("seq", "smiles", F.coalesce(F.col("_found"), F.lit(False)).alias("accepted"), "inchi"))


def molecule_key(smiles: Column | str) -> Column:
    """A molecule's key for joins and groups: its SMILES, or the SHA-256 digest of a long one, as every atom carries it."""
    return F.when(F.octet_length(smiles) < LONG_SMILES, F.col(smiles) if isinstance(smiles, str) else smiles).otherwise(F.sha2(smiles, 256))


def tasks_for(atoms: DataFrame) -> int:
    """Among how many tasks to deal out ``atoms``: all shuffle partitions, and more for a large table, so that a task's share stays bounded.

    Atoms compress so well that Spark would else join many partitions to one, whose groups then don't fit into a task's memory.
    """
    return max(int(atoms.sparkSession.conf.get("spark.sql.shuffle.partitions")), atoms.count() // ATOMS_TOGETHER + 1)


def distinct_atoms(atoms: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per (molecule, atom_index), with the ``chunk`` that the index is in; rows equal on those two are exact copies.

    ``molecule`` is the :func:`molecule_key`.  Rows are dealt out by molecule and chunk, so what is grouped by these stays where it is; ``tasks``
    is :func:`tasks_for` these atoms, where that is known already.
    """
    known = atoms.filter(F.col("smiles").isNotNull() & F.col("atom_index").isNotNull())
    keyed = known.select(molecule_key("smiles").alias("molecule"), F.floor(F.col("atom_index") / F.lit(ATOM_CHUNK)).alias("chunk"),
                         "atom_index", "atomic_number", "x", "y", "z")
    return keyed.repartition(tasks or tasks_for(atoms), "molecule", "chunk").dropDuplicates(["molecule", "chunk", "atom_index"])


def with_smiles(rows: DataFrame, atoms: DataFrame) -> DataFrame:
    """``rows`` with the SMILES of their molecule keys: only long ones have to be looked up."""
    long = (atoms.filter(F.octet_length("smiles") >= LONG_SMILES)
            .select(molecule_key("smiles").alias("molecule"), F.col("smiles").alias("_long")).distinct())
    return rows.join(long, "molecule", "left").withColumn("smiles", F.coalesce("_long", "molecule")).drop("_long")


def _with_symbols(atoms: DataFrame, elements: DataFrame) -> DataFrame:
    el = F.broadcast(elements.select("atomic_number", "symbol"))
    return atoms.join(el, "atomic_number", "left")


def _atom_chunks(atoms: DataFrame, elements: DataFrame) -> DataFrame:
    """(molecule, chunk, atomic_numbers, symbols, positions): aligned arrays in atom order for each chunk of a molecule."""
    a = _with_symbols(distinct_atoms(atoms), elements)
    pos = F.when(F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull(),
                 F.array(F.col("x").cast("double"), F.col("y").cast("double"), F.col("z").cast("double")))
    atom = F.struct("atom_index", "atomic_number", "symbol", pos.alias("position"))
    chunks = a.groupBy("molecule", "chunk").agg(F.array_sort(F.collect_list(atom)).alias("_atoms"))
    return chunks.select("molecule", "chunk", F.col("_atoms.atomic_number").alias("atomic_numbers"), F.col("_atoms.symbol").alias("symbols"),
                         F.col("_atoms.position").alias("positions"))


def _chunks_in_order(*fields: str) -> list[Column]:
    """Aggregates that give, for each field, the list of its values in the order of their chunks."""
    chunks = F.array_sort(F.collect_list(F.when(F.col("chunk").isNotNull(), F.struct("chunk", *fields))))
    return [chunks[field] for field in fields]


def assemble_molecules(atoms: DataFrame, elements: DataFrame) -> DataFrame:
    """One record per molecule: aligned atomic numbers, symbols and positions in atom order.

    Atoms are first sorted inside chunks of :data:`ATOM_CHUNK` indices, then the
    sorted chunks of a molecule are concatenated in chunk order.
    """
    numbers, symbols, positions = map(F.flatten, _chunks_in_order("atomic_numbers", "symbols", "positions"))
    return (with_smiles(_atom_chunks(atoms, elements), atoms).groupBy("molecule", "smiles")
            .agg(F.sum(F.size("symbols")).cast("int").alias("atom_count"), numbers.alias("atomic_numbers"), symbols.alias("symbols"),
                 positions.alias("positions"))
            .drop("molecule"))


def _hill_term(x: Column) -> Column:
    return F.concat(x["symbol"], F.when(x["n"] == 1, F.lit("")).otherwise(x["n"].cast("string")))


def molecular_formula(atoms: DataFrame, elements: DataFrame) -> DataFrame:
    """Hill-order formula of each molecule from its atoms (C, then H, then alphabetical; no C: all alphabetical)."""
    return with_smiles(_formulas(atoms, elements), atoms).select("smiles", "formula", "atom_count", "skipped_atoms")


def _formulas(atoms: DataFrame, elements: DataFrame) -> DataFrame:
    """:func:`molecular_formula` by molecule key.

    Atoms are counted per (molecule, element) first, so the per-molecule lists
    hold one entry per element however large the molecule is.
    """
    tasks = tasks_for(atoms)
    per_chunk = distinct_atoms(atoms, tasks).groupBy("molecule", "chunk", "atomic_number").agg(F.count(F.lit(1)).alias("n"))
    per_el = _with_symbols(per_chunk, elements).repartition(tasks, "molecule").groupBy("molecule", "symbol").agg(F.sum("n").alias("n"))
    per_mol = per_el.groupBy("molecule").agg(
        F.collect_list(F.when(F.col("symbol").isNotNull(), F.struct("symbol", "n"))).alias("_els"),
        F.sum("n").cast("long").alias("atom_count"),
        F.coalesce(F.sum(F.when(F.col("symbol").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("skipped_atoms"))
    has_c = F.exists("_els", lambda x: x["symbol"] == "C")
    keyed = F.transform("_els", lambda x: F.struct(
        F.when(x["symbol"] == "C", 0).when((x["symbol"] == "H") & has_c, 1).otherwise(2).alias("r"),
        x["symbol"].alias("symbol"), x["n"].alias("n")))
    formula = F.array_join(F.transform(F.array_sort(keyed), _hill_term), "")
    return per_mol.select("molecule", formula.alias("formula"), "atom_count", "skipped_atoms")


def _parameters(calc_type: str) -> list[Column]:
    dft = calc_type == "dft"
    md = calc_type == "md"
    return [
        F.lit(DFT_PARAMETERS["functional"] if dft else None).cast("string").alias("functional"),
        F.lit(DFT_PARAMETERS["basis_set"] if dft else None).cast("string").alias("basis_set"),
        F.lit(DFT_PARAMETERS["task"] if dft else None).cast("string").alias("task"),
        F.lit(MD_PARAMETERS["ensemble"] if md else None).cast("string").alias("ensemble"),
        F.lit(MD_PARAMETERS["temperature"] if md else None).cast("double").alias("temperature"),
        F.lit(MD_PARAMETERS["steps"] if md else None).cast("int").alias("steps"),
        F.lit(MD_PARAMETERS["timestep"] if md else None).cast("double").alias("timestep"),
    ]


def _requested(accepted: DataFrame, atoms: DataFrame, elements: DataFrame, chunks: DataFrame, *gathered: Column) -> DataFrame:
    """Accepted molecules with their formula and what ``gathered`` makes of their chunks of atoms.

    Each chunk is joined by itself, and a molecule's chunks meet only in the row that is returned: that of a very large molecule is never
    shuffled or sorted.
    """
    rows = accepted.withColumn("molecule", molecule_key("smiles"))
    # Equal rows are told apart by a number, so each gathers its own chunks.
    told = (rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).drop("_copies"))
    told = told.join(_formulas(atoms, elements).select("molecule", "formula"), "molecule", "left")
    return (told.join(chunks, "molecule", "left").groupBy(*told.columns)
            .agg(*gathered).drop("molecule", "_copy"))


def build_requests(mols: DataFrame, structures: DataFrame, atoms: DataFrame, elements: DataFrame,
                   calc_type: str = "dft") -> DataFrame:
    """The nested request fields of each accepted listed molecule."""
    accepted = split_prepared(mols, structures).filter(F.col("accepted")).drop("accepted")
    chunks = _atom_chunks(atoms, elements).select("molecule", "chunk", "symbols", "positions")
    symbols, positions = map(F.flatten, _chunks_in_order("symbols", "positions"))
    return _requested(accepted, atoms, elements, chunks, symbols.alias("elements"), positions.alias("positions")).select(
        "seq", "smiles", "elements", "positions",
        F.lit(None).cast("array<array<double>>").alias("lattice"),
        F.lit(calc_type).alias("calculation_type"),
        *_parameters(calc_type),
        "inchi", "formula")


def _request_json(elements: Column, positions: Column, calc_type: str) -> Column:
    """The request document as JSON text: unused parameters omitted, ``lattice`` kept as null.

    ``elements`` and ``positions`` are the texts between the brackets of these two lists.
    """
    used = {"dft": ["functional", "basis_set", "task"], "md": ["temperature", "steps", "timestep", "ensemble"]}.get(calc_type)
    values = dict(zip(["functional", "basis_set", "task", "ensemble", "temperature", "steps", "timestep"], _parameters(calc_type)))
    params = F.to_json(F.struct(*[values[name] for name in used])) if used else F.lit("{}")
    rest = F.to_json(F.struct(F.struct(F.lit(calc_type).alias("type"), F.parse_json(params).alias("parameters")).alias("calculation"),
                              F.struct("smiles", "inchi", "formula").alias("metadata")), {"ignoreNullFields": "false"})
    return F.concat(F.lit('{"molecule":{"elements":['), elements, F.lit('],"positions":['), positions, F.lit('],"lattice":null},'),
                    F.substr(rest, F.lit(2)))


def listed_molecules(lines: DataFrame, structures: DataFrame, size: int = 10) -> DataFrame:
    """Kept list lines with batch number, acceptance and InChI.

    Batches are numbered before rejection, so a molecule that failed preparation
    still uses its slot.
    """
    batches = assign_batches(read_molecule_list(lines), size)
    found = _distinct_structures(structures).select("smiles", "inchi", F.lit(True).alias("_found"))
    return (batches.join(found, "smiles", "left")
            .select("seq", "source_file", "smiles", "batch", F.coalesce("_found", F.lit(False)).alias("accepted"), "inchi"))


def request_documents(listed: DataFrame, atoms: DataFrame, elements: DataFrame, calc_type: str = "dft") -> DataFrame:
    """The accepted ones of the :func:`listed_molecules` with their request as JSON text, which is written for each chunk of atoms first."""
    inner = {name: F.expr(f"substring(to_json({name}), 2, length(to_json({name})) - 2)").alias(name) for name in ("symbols", "positions")}
    chunks = _atom_chunks(atoms, elements).select("molecule", "chunk", *inner.values())
    symbols, positions = [F.concat_ws(",", texts) for texts in _chunks_in_order("symbols", "positions")]
    return (_requested(listed.filter("accepted"), atoms, elements, chunks, symbols.alias("_symbols"), positions.alias("_positions"))
            .select("seq", "source_file", "smiles", "batch", "accepted",
                    _request_json(F.col("_symbols"), F.col("_positions"), calc_type).alias("request_json")))


def submit_requests(lines: DataFrame, structures: DataFrame, atoms: DataFrame, elements: DataFrame,
                    size: int = 10, calc_type: str = "dft") -> DataFrame:
    """Kept list lines with batch number, acceptance and the request JSON of accepted ones."""
    listed = listed_molecules(lines, structures, size)
    return with_rejected(request_documents(listed, atoms, elements, calc_type), listed.filter("not accepted"))


def with_rejected(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Accepted molecules with their requests, and the rejected ones without."""
    return documents.unionByName(rejected.select("seq", "source_file", "smiles", "batch", F.lit(False).alias("accepted"),
                                                 F.lit(None).cast("string").alias("request_json")))


def counted_acks(acks: DataFrame) -> DataFrame:
    """Acknowledgements carrying a job id (refused requests have none)."""
    return acks.filter(F.col("job_id").isNotNull() & (F.length(F.trim(F.col("job_id"))) > 0))


def record_submissions(lines: DataFrame, structures: DataFrame, atoms: DataFrame, elements: DataFrame,
                       acks: DataFrame, calc_type: str = "dft") -> DataFrame:
    """SUBMITTED calculation rows of the acknowledged accepted requests, stamped to the second."""
    mols = read_molecule_list(lines)
    accepted = split_prepared(mols, structures).filter(F.col("accepted")).select("seq", "smiles", "inchi")
    formula = _formulas(atoms, elements).select("molecule", "formula")
    j = counted_acks(acks).join(accepted, "seq").withColumn("molecule", molecule_key("smiles")).join(formula, "molecule", "left")
    return j.select(
        F.col("job_id").alias("id"), "smiles", "inchi", "formula",
        F.lit(calc_type).alias("calculation_type"), F.lit("SUBMITTED").alias("status"),
        truncated(F.col("ack_time"), 1).alias("submission_time"),
        F.lit(None).cast("timestamp_ntz").alias("completion_time"),
        "seq")


def extend_queue(queue: DataFrame, submissions: DataFrame) -> DataFrame:
    """The existing queue in pos order followed by new job ids in ack seq order, renumbered from 0."""
    top = queue.agg(F.coalesce(F.max("pos"), F.lit(-1)).alias("_top"))
    new = (submissions.crossJoin(F.broadcast(top))
           .select((F.col("_top") + 1 + F.col("seq")).alias("_order"), F.col("id").alias("job_id")))
    old = queue.select(F.col("pos").alias("_order"), "job_id")
    return (dense_index(old.unionByName(new), "_order", name="pos")
            .select("pos", "job_id").orderBy("pos"))


def batch_outcomes(lines: DataFrame, structures: DataFrame, acks: DataFrame, size: int = 10) -> DataFrame:
    """Per (source file, batch): molecules, accepted, acknowledged and refused counts."""
    mols = read_molecule_list(lines)
    b = assign_batches(mols, size).select("seq", "source_file", "batch")
    acc = split_prepared(mols, structures).select("seq", "accepted")
    ack = counted_acks(acks).select("seq", F.lit(True).alias("_ack"))
    j = b.join(acc, "seq").join(ack, "seq", "left")
    acked = F.col("accepted") & F.coalesce(F.col("_ack"), F.lit(False))
    return (j.groupBy("source_file", "batch")
            .agg(F.count(F.lit(1)).alias("molecules"), F.count_if(F.col("accepted")).alias("accepted"),
                 F.count_if(acked).alias("acknowledged"))
            .withColumn("refused", F.col("accepted") - F.col("acknowledged"))
            .orderBy("source_file", "batch"))


def element_frequency(atoms: DataFrame, elements: DataFrame) -> DataFrame:
    """Atoms and molecules per atomic number (NULL a group), with the element symbol."""
    a = distinct_atoms(atoms)
    g = a.groupBy("atomic_number").agg(F.count(F.lit(1)).alias("atoms"), F.countDistinct("molecule").alias("molecules"))
    el = F.broadcast(elements.select("atomic_number", "symbol"))
    return (g.join(el, "atomic_number", "left").select("atomic_number", "symbol", "atoms", "molecules")
            .orderBy(F.col("atomic_number").asc_nulls_last()))


ELEMENT_FREQUENCY_SQL = """
WITH a AS (SELECT DISTINCT ON (smiles, atom_index) smiles, atom_index, atomic_number FROM atoms
           WHERE smiles IS NOT NULL AND atom_index IS NOT NULL)
SELECT a.atomic_number, e.symbol, count(*) AS atoms, count(DISTINCT a.smiles) AS molecules
FROM a LEFT JOIN elements e ON e.atomic_number = a.atomic_number
GROUP BY a.atomic_number, e.symbol
"""


def molecule_size_distribution(atoms: DataFrame) -> DataFrame:
    """Number of molecules per atom count (all atoms, unknown elements included)."""
    sizes = distinct_atoms(atoms).groupBy("molecule").agg(F.count(F.lit(1)).alias("atom_count"))
    return sizes.groupBy("atom_count").agg(F.count(F.lit(1)).alias("molecules")).orderBy("atom_count")


MOLECULE_SIZE_DISTRIBUTION_SQL = """
SELECT atom_count, count(*) AS molecules FROM (
  SELECT smiles, count(DISTINCT atom_index) AS atom_count FROM atoms WHERE atom_index IS NOT NULL GROUP BY smiles)
GROUP BY atom_count
"""


def formula_mismatch(calcs: DataFrame, atoms: DataFrame, elements: DataFrame) -> DataFrame:
    """Stored calculations whose formula differs from the one computed from the atoms."""
    f = _formulas(atoms, elements).select("molecule", F.col("formula").alias("atoms_formula"))
    c = calcs.filter(F.col("formula").isNotNull() & F.col("smiles").isNotNull()).withColumn("molecule", molecule_key("smiles"))
    return (c.join(f, "molecule").filter(F.col("formula") != F.col("atoms_formula"))
            .select("id", "smiles", F.col("formula").alias("stored_formula"), "atoms_formula"))


def molecules_with_symbol(atoms: DataFrame, elements: DataFrame, symbol: str) -> DataFrame:
    """Distinct smiles having an atom of the given element symbol."""
    el = F.broadcast(elements.filter(F.col("symbol") == F.lit(symbol)).select("atomic_number"))
    return atoms.join(el, "atomic_number", "left_semi").select("smiles").distinct()


def screen_with_element(calcs: DataFrame, props: DataFrame, atoms: DataFrame, elements: DataFrame,
                        name: str = "band_gap", threshold: float = 2.0, symbol: str = "F") -> DataFrame:
    """Calculations above a property threshold whose molecule contains an element, with the best value."""
    best = (props.filter((F.col("property_name") == F.lit(name)) & usable(F.col("property_value"))
                         & (F.col("property_value") > float_threshold(threshold)))
            .groupBy(F.col("calculation_id").alias("id"))
            .agg(F.max(F.col("property_value").cast("double")).alias("value")))
    pairs = calcs.filter(F.col("id").isNotNull() & F.col("smiles").isNotNull()).select("id", "smiles").distinct()
    return (pairs.join(best, "id").join(molecules_with_symbol(atoms, elements, symbol), "smiles", "left_semi")
            .select("id", "smiles", "value").orderBy("id", "smiles"))


def failure_rate_by_element(calcs: DataFrame, atoms: DataFrame, elements: DataFrame,
                            deduped: DataFrame | None = None) -> DataFrame:
    """Share of finished calculations that failed, per element contained in the molecule."""
    d = deduped if deduped is not None else store_dedup(calcs)
    fin = d.filter(is_terminal(F.col("status")) & F.col("smiles").isNotNull()).select(
        "id", "smiles", is_failure(F.col("status")).alias("_failed"))
    el = F.broadcast(elements.select("atomic_number", "symbol"))
    contains = atoms.join(el, "atomic_number").select("smiles", "symbol").distinct()
    return (fin.join(contains, "smiles")
            .groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("finished"), F.count_if(F.col("_failed")).alias("failed"))
            .withColumn("failure_rate", F.col("failed").cast("double") / F.col("finished"))
            .orderBy("symbol"))
