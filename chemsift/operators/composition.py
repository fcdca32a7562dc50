"""Energies explained by what molecules are made of."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemsift.functions.status import is_success
from chemsift.operators.analytics import store_dedup
from chemsift.operators.correlation import property_matrix
from chemsift.operators.prepare import distinct_atoms, molecule_key


def compositions(atoms: DataFrame, elements: DataFrame) -> DataFrame:
    """(molecule, atom_count, shares) of molecules whose atoms are all of known elements; a share is (element, share of the atoms)."""
    known = F.broadcast(elements.select("atomic_number", F.lit(True).alias("known")))
    counts = distinct_atoms(atoms).groupBy("molecule", "atomic_number").agg(F.count(F.lit(1)).alias("n")).join(known, "atomic_number", "left")
    whole = counts.groupBy("molecule").agg(F.sum("n").alias("atom_count"), F.count_if(F.col("known").isNull()).alias("unknown"),
                                         F.collect_list(F.struct(F.col("atomic_number").alias("element"), "n")).alias("counts"))
    shares = F.transform("counts", lambda x: F.struct(x["element"].alias("element"), (x["n"] / F.col("atom_count")).alias("share")))
    return whole.where("unknown = 0").select("molecule", "atom_count", shares.alias("shares"))


def composition_energies(calcs: DataFrame, props: DataFrame, atoms: DataFrame, elements: DataFrame, calc_type: str = "dft") -> DataFrame:
    """Energy per atom of completed calculations, and what their composition lets expect: id, smiles, atom_count, energy_per_atom, fitted_per_atom.

    Every element gets one energy, so that the squared differences add up to the least.  Spark sums the normal equations of this fit over all
    cases; the driver solves them, and they have no more rows than there are elements.  Where several solutions are equally good,
    for example if two elements always come in the same ratio, the fitted values are the same for all.
    """
    energies = property_matrix(props, ["total_energy"]).where(F.col("id").isNotNull() & (F.abs("total_energy") < float("inf")))
    done = store_dedup(calcs).where((F.col("calculation_type") == calc_type) & is_success(F.col("status"))).select("id", "smiles", molecule_key("smiles").alias("molecule"))
    cases = (done.join(energies, "id").join(compositions(atoms, elements), "molecule")
             .select("id", "smiles", "atom_count", (F.col("total_energy") / F.col("atom_count")).alias("energy_per_atom"), "shares"))

    one = cases.select("energy_per_atom", "shares", F.explode("shares").alias("a"))
    sums = (one.select("a", F.explode(F.concat("shares", F.array(F.struct(F.lit(None).cast("int").alias("element"), F.col("energy_per_atom").alias("share"))))).alias("b"))
            .groupBy(F.col("a.element").alias("row"), F.col("b.element").alias("column")).agg(F.sum(F.col("a.share") * F.col("b.share")).alias("total"))
            .collect())
    known = sorted({s.row for s in sums})
    place = {element: k for k, element in enumerate(known)}
    matrix, right = np.zeros((len(known), len(known))), np.zeros(len(known))
    for s in sums:
        if s.column is None:  # the products with the energies
            right[place[s.row]] = s.total
        else:
            matrix[place[s.row], place[s.column]] = s.total
    solved = np.linalg.lstsq(matrix, right, rcond=1e-12)[0] if known else right
    energy = F.create_map(*[F.lit(v) for element, value in zip(known, solved) for v in (element, float(value))]) if known else None
    fitted = F.lit(0.0) if energy is None else F.aggregate("shares", F.lit(0.0), lambda total, x: total + x["share"] * energy[x["element"]])
    return cases.select("id", "smiles", "atom_count", "energy_per_atom", fitted.alias("fitted_per_atom"))
