"""Checks of molecules' 3D structures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemsift.operators.prepare import distinct_atoms, tasks_for, with_smiles

AXES = ("x", "y", "z")

#: The width of a block of space, in times the limit.
BLOCK = 16


def close_contacts(atoms: DataFrame, limit: float = 0.5) -> DataFrame:
    """Molecules with atoms closer together than ``limit`` Angstrom: smiles, contacts (pairs of atoms) and min_distance.

    Space is divided into blocks many times as wide as ``limit``, so a very large molecule is spread over many tasks.  An atom is sent to its own
    block, and to those below it that it is near enough to for a contact.  In a block, atoms are in the order of x, and each meets those that follow
    within ``limit``.  Atoms at the same place are counted together: they are all in contact, however many.  Atoms without a finite position are left out.
    """
    if not limit > 0:
        raise ValueError("the limit must be greater than 0")
    reach, width = limit * (1 + 1e-6), limit * BLOCK
    tasks = tasks_for(atoms)
    a = distinct_atoms(atoms, tasks)
    for c in AXES:
        a = a.where(F.abs(c) < float("inf"))  # neither NULL nor NaN, too
    # Adding 0.0 makes one place of 0.0 and -0.0.
    a = a.select("molecule", *[(F.col(c).cast("double") + 0.0).alias(c) for c in AXES])
    for c in AXES:
        a = a.withColumn(f"block_{c}", F.explode(F.array_distinct(F.array(F.floor(F.col(c) / width), F.floor((F.col(c) - reach) / width)))))
    block = ["molecule", *[f"block_{c}" for c in AXES]]
    places = a.repartition(tasks, *block).groupBy(*block, *AXES).agg(F.count(F.lit(1)).alias("n"))

    near = F.expr(f"collect_list(struct(x, y, z, n)) OVER (PARTITION BY {', '.join(block)} ORDER BY x RANGE BETWEEN CURRENT ROW AND {reach!r}D FOLLOWING)")
    pairs = places.withColumn("near", near).withColumn("other", F.explode("near"))
    here, there = F.struct(*AXES), F.struct(*[F.col(f"other.{c}").alias(c) for c in AXES])
    # Two atoms may meet in several blocks; the least one that either is in counts.
    for c in AXES:
        pairs = pairs.where(F.floor(F.least(F.col(c), F.col(f"other.{c}")) / width) == F.col(f"block_{c}"))
    distance = F.sqrt(sum((F.col(c) - F.col(f"other.{c}")) * (F.col(c) - F.col(f"other.{c}")) for c in AXES))
    contacts = (pairs.where(here <= there)
                .select("molecule", distance.alias("distance"), F.when(here == there, F.expr("n * (n - 1) div 2")).otherwise(F.col("n") * F.col("other.n")).alias("pairs"))
                .where((F.col("distance") < limit) & (F.col("pairs") > 0)))
    found = contacts.groupBy("molecule").agg(F.sum("pairs").alias("contacts"), F.min("distance").alias("min_distance"))
    return with_smiles(found, atoms).select("smiles", "contacts", "min_distance")
