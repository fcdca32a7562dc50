"""One identity for each molecule, however its SMILES is written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemsift.functions.text import blank_to_null
from chemsift.sources.outputs import materialize


def _least_reachable(links: DataFrame, folder: str) -> DataFrame:
    """(smiles, molecule): the least text that ``links`` (smiles, molecule), with ``molecule`` the lesser, lead to.

    In each step every text joins its greater neighbours, then its lesser ones, to the least around it.  A chain becomes a star in a
    logarithmic number of steps, each written below ``folder``.
    """
    links, before, step = materialize(links, f"{folder}/0"), None, 0
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("smiles", "molecule").cast("decimal(38,0)"))).head()
        if state == before:
            return links
        before, step = state, step + 1
        both = links.union(links.select("molecule", "smiles"))
        least = both.groupBy("smiles").agg(F.least("smiles", F.min("molecule")).alias("least"))
        up = both.where("molecule > smiles").join(least, "smiles").select(F.col("molecule").alias("smiles"), F.col("least").alias("molecule")).distinct()
        least = up.groupBy("smiles").agg(F.min("molecule").alias("least"))
        down = up.join(least, "smiles").where("molecule <> least").select(F.col("molecule").alias("smiles"), F.col("least").alias("molecule"))
        links = materialize(down.union(least).distinct(), f"{folder}/{step}")


def molecule_registry(structures: DataFrame, calcs: DataFrame, folder: str) -> DataFrame:
    """(smiles, molecule, spellings, calculations) for every distinct SMILES of both tables.

    SMILES that occur with the same InChI are one molecule, named by the least of them, and so are those that a chain of such pairs links.
    Blank texts count as missing.  Intermediate tables go below ``folder``.
    """
    smiles, inchi = blank_to_null(F.col("smiles")).alias("smiles"), blank_to_null(F.col("inchi")).alias("inchi")
    stored = calcs.select(smiles, inchi, "id").where("smiles is not null")
    known = materialize(structures.select(smiles, inchi).where("smiles is not null").union(stored.drop("id")).distinct(), f"{folder}/known")
    first = known.where("inchi is not null").groupBy("inchi").agg(F.min("smiles").alias("molecule"))
    links = known.join(first, "inchi").where("smiles <> molecule").select("smiles", "molecule").distinct()
    found = _least_reachable(links, f"{folder}/links")
    named = materialize(known.select("smiles").distinct().join(found, "smiles", "left")
                        .select("smiles", F.coalesce("molecule", "smiles").alias("molecule")), f"{folder}/named")
    spellings = named.groupBy("molecule").agg(F.count(F.lit(1)).alias("spellings"))
    runs = (stored.where("id is not null").select("smiles", "id").distinct().join(named, "smiles").select("molecule", "id").distinct()
            .groupBy("molecule").agg(F.count(F.lit(1)).alias("calculations")))
    return (named.join(spellings, "molecule").join(runs, "molecule", "left")
            .select("smiles", "molecule", "spellings", F.coalesce("calculations", F.lit(0)).cast("bigint").alias("calculations")))
