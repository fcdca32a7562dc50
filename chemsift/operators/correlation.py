"""Wide views of properties and the correlations between them.

``property_matrix`` pivots the requested property names into one double column
each (the greatest usable value per calculation).  The correlation operators
then work on complete cases only (listwise deletion) and compute every pair in
a single aggregation pass: ``covar_samp`` over the product of ``stddev_samp``,
with ``try_divide`` so that a constant column gives NULL instead of an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chemsift.functions.text import slug
from chemsift.functions.values import usable_double

DEFAULT_NAMES = ("total_energy", "band_gap", "formation_energy")


def column_names(names: Sequence[str]) -> list[str]:
    """Column names of the requested properties; refuses names that collide after cleaning."""
    cols = [slug(n) for n in names]
    if len(set(cols)) != len(cols):
        raise ValueError(f"property names collide after '/' is replaced by '_': {list(names)}")
    return cols


def property_matrix(props: DataFrame, names: Sequence[str] = DEFAULT_NAMES) -> DataFrame:
    """One row per calculation id having a requested property, one column per name.

    The ``isin`` filter runs before the pivot and reaches the parquet scan.
    """
    names = list(names)
    cols = column_names(names)
    wide = (props.filter(F.col("property_name").isin(*names))
            .groupBy(F.col("calculation_id").alias("id"))
            .pivot("property_name", names)
            .agg(F.max(usable_double(F.col("property_value")))))
    return wide.select("id", *[F.col(f"`{n}`").cast("double").alias(c) for n, c in zip(names, cols)])


PROPERTY_MATRIX_SQL = """
SELECT calculation_id AS id,
  max(CASE WHEN property_name = 'total_energy' AND NOT isnan(property_value) THEN CAST(property_value AS DOUBLE) END) AS total_energy,
  max(CASE WHEN property_name = 'band_gap' AND NOT isnan(property_value) THEN CAST(property_value AS DOUBLE) END) AS band_gap,
  max(CASE WHEN property_name = 'formation_energy' AND NOT isnan(property_value) THEN CAST(property_value AS DOUBLE) END) AS formation_energy
FROM calc_properties WHERE property_name IN ('total_energy', 'band_gap', 'formation_energy')
GROUP BY calculation_id
"""


def complete_cases(matrix: DataFrame) -> DataFrame:
    """Rows of a property matrix with an id and a value in every column."""
    cond = F.col("id").isNotNull()
    for c in matrix.columns:
        if c != "id":
            cond = cond & F.col(f"`{c}`").isNotNull()
    return matrix.filter(cond)


COMPLETE_CASES_SQL = f"""
SELECT * FROM ({PROPERTY_MATRIX_SQL})
WHERE id IS NOT NULL AND total_energy IS NOT NULL AND band_gap IS NOT NULL AND formation_energy IS NOT NULL
"""


def _pair_corr(a: Column, b: Column, same: bool) -> Column:
    if same:
        sd = F.stddev_samp(a)
        return F.when(sd > 0, F.lit(1.0))
    return F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b))


def _pairs_struct(names: Sequence[str], cols: Sequence[str], diagonal: bool, ordered: bool) -> list[Column]:
    out = []
    for i, (ni, ci) in enumerate(zip(names, cols)):
        for j, (nj, cj) in enumerate(zip(names, cols)):
            if (i == j and not diagonal) or (not ordered and j <= i and not (diagonal and i == j)):
                continue
            out.append(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(ni).alias("prop1"),
                                F.lit(nj).alias("prop2"),
                                _pair_corr(F.col(f"`{ci}`"), F.col(f"`{cj}`"), i == j).alias("corr")))
    return out


def correlation_matrix(props: DataFrame, names: Sequence[str] = DEFAULT_NAMES) -> DataFrame:
    """Pearson correlation of every ordered pair of names (diagonal included) over complete cases."""
    names = list(names)
    if len(names) < 2:
        raise ValueError("correlation needs at least two property names")
    cols = column_names(names)
    cases = complete_cases(property_matrix(props, names))
    agg = cases.agg(F.array(*_pairs_struct(names, cols, diagonal=True, ordered=True)).alias("pairs"))
    return agg.select(F.inline("pairs")).select("prop1", "prop2", "corr")


def top_correlations(props: DataFrame, names: Sequence[str] = DEFAULT_NAMES, k: int = 10) -> DataFrame:
    """Pairs i < j ranked by absolute correlation (NULL last), ties in request order."""
    return _ranked_pairs(props, names, k).select("rank", "prop1", "prop2", "corr")


def _ranked_pairs(props: DataFrame, names: Sequence[str], k: int) -> DataFrame:
    """The ranking of :func:`top_correlations` with the request positions ``i`` and ``j``.

    The ranking happens inside the single aggregate row (``array_sort``), so no
    window or extra shuffle is needed.
    """
    names = list(names)
    if len(names) < 2:
        raise ValueError("correlation needs at least two property names")
    cols = column_names(names)
    cases = complete_cases(property_matrix(props, names))
    pairs = F.array(*_pairs_struct(names, cols, diagonal=False, ordered=False))
    ranked = F.array_sort(F.transform(F.col("pairs"), lambda p: F.struct(
        p["corr"].isNull().alias("n"), (-F.abs(p["corr"])).alias("a"), p["i"].alias("i"), p["j"].alias("j"),
        p.alias("p"))))
    return (cases.agg(pairs.alias("pairs"))
            .select(F.posexplode(ranked).alias("pos", "e"))
            .filter(F.col("pos") < k)
            .select((F.col("pos") + 1).cast("int").alias("rank"),
                    F.regexp_replace(F.col("e.p.prop1"), "/", "_").alias("prop1"),
                    F.regexp_replace(F.col("e.p.prop2"), "/", "_").alias("prop2"),
                    F.col("e.p.corr").alias("corr"),
                    F.col("e.p.i").alias("i"), F.col("e.p.j").alias("j"))
            .orderBy("rank"))


def top_pair_points(props: DataFrame, names: Sequence[str] = DEFAULT_NAMES) -> DataFrame:
    """The complete-case (x, y) points of the top-ranked pair: the data behind its scatter plot."""
    names = list(names)
    cols = column_names(names)
    cases = complete_cases(property_matrix(props, names))
    if len(names) < 2:
        return cases.select("id", F.lit(None).cast("double").alias("x"), F.lit(None).cast("double").alias("y")).limit(0)
    top = _ranked_pairs(props, names, 1).select("i", "j")
    values = F.array(*[F.col(f"`{c}`") for c in cols])
    return (cases.crossJoin(F.broadcast(top))
            .select("id", F.element_at(values, F.col("i") + 1).alias("x"), F.element_at(values, F.col("j") + 1).alias("y"))
            .orderBy("id"))


def correlation_by_type(calcs: DataFrame, props: DataFrame, names: Sequence[str] = DEFAULT_NAMES) -> DataFrame:
    """Correlation of every ordered pair of names within each calculation type.

    Complete cases join the distinct (id, calculation_type) pairs of the store;
    the pairwise aggregates are partial, so a dominant type does not end in one task.
    """
    names = list(names)
    if len(names) < 2:
        raise ValueError("correlation needs at least two property names")
    cols = column_names(names)
    cases = complete_cases(property_matrix(props, names))
    types = calcs.filter(F.col("id").isNotNull()).select("id", "calculation_type").distinct()
    grouped = cases.join(types, "id").groupBy("calculation_type").agg(
        F.count(F.lit(1)).alias("cases"),
        F.array(*_pairs_struct(names, cols, diagonal=True, ordered=True)).alias("pairs"))
    return (grouped.select("calculation_type", "cases", F.inline("pairs"))
            .select("calculation_type", "prop1", "prop2", "cases", "corr")
            .orderBy(F.col("calculation_type").asc_nulls_last(), "prop1", "prop2"))


def property_regression(props: DataFrame, x: str = "band_gap", y: str = "formation_energy") -> DataFrame:
    """Least-squares line ``y = intercept + slope * x`` and r² over complete cases of [x, y]."""
    cx, cy = column_names([x, y])
    cases = complete_cases(property_matrix(props, [x, y]))
    a, b = F.col(f"`{cx}`"), F.col(f"`{cy}`")
    g = cases.agg(F.count(F.lit(1)).alias("n"), F.covar_samp(a, b).alias("cov"), F.var_samp(a).alias("vx"),
                  F.var_samp(b).alias("vy"), F.avg(a).alias("mx"), F.avg(b).alias("my"))
    slope = F.when((F.col("n") >= 2) & (F.col("vx") > 0), F.col("cov") / F.col("vx"))
    r2 = F.when((F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0),
                F.pow(F.col("cov"), 2) / (F.col("vx") * F.col("vy")))
    return g.select(F.lit(x).alias("x_name"), F.lit(y).alias("y_name"), "n",
                    slope.alias("slope"), (F.col("my") - slope * F.col("mx")).alias("intercept"), r2.alias("r2"))
