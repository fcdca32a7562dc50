"""Screening reports over the calculation store.

``calcs`` is the ``calculations`` table (one row per job, ids may repeat) and
``props`` the ``calc_properties`` table (entity-attribute-value, 32-bit values
that may be NULL or NaN).  Each function returns a lazy DataFrame; values are
widened to double before any arithmetic, NaN and NULL are excluded from
statistics, and every top-k has a total tie-break so results are repeatable.
Each ``*_SQL`` constant states the same result in DuckDB SQL over the tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemsift.functions.status import TERMINAL, is_failure, is_success, is_terminal
from chemsift.functions.text import slug
from chemsift.functions.times import ntz_micros, seconds_between
from chemsift.functions.values import float_threshold, missing_last, usable, usable_double
from chemsift.operators.topk import top_k_per_group

# --------------------------------------------------------------------------- counts


def property_counts(props: DataFrame) -> DataFrame:
    """Rows per property name (all rows count), most frequent first."""
    return (props.groupBy("property_name").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("property_name").asc_nulls_last()))


PROPERTY_COUNTS_SQL = """
SELECT property_name, count(*) AS count FROM calc_properties
GROUP BY property_name ORDER BY count DESC, property_name ASC NULLS LAST
"""


def calculation_type_counts(calcs: DataFrame) -> DataFrame:
    """Rows per calculation type, NULL its own group, most frequent first."""
    return (calcs.groupBy("calculation_type").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("calculation_type").asc_nulls_last()))


CALCULATION_TYPE_COUNTS_SQL = """
SELECT calculation_type, count(*) AS count FROM calculations
GROUP BY calculation_type ORDER BY count DESC, calculation_type ASC NULLS LAST
"""


def status_shares(calcs: DataFrame) -> DataFrame:
    """Rows per status with the total and each status's percentage of it.

    The total is summed from the per-status counts (a handful of rows), so the
    table is scanned once and no window spans the whole table.
    """
    counts = calcs.groupBy("status").agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count").cast("long").alias("total"))
    return (counts.crossJoin(F.broadcast(total))
            .withColumn("percent", F.lit(100.0) * F.col("count") / F.col("total"))
            .orderBy(F.col("count").desc(), F.col("status").asc_nulls_last()))


STATUS_SHARES_SQL = """
SELECT status, count(*) AS count, (SELECT count(*) FROM calculations) AS total,
       100.0 * count(*) / (SELECT count(*) FROM calculations) AS percent
FROM calculations GROUP BY status ORDER BY count DESC, status ASC NULLS LAST
"""


def status_by_type(calcs: DataFrame) -> DataFrame:
    """Rows per (calculation_type, status) pair, NULL a group in either column."""
    return (calcs.groupBy("calculation_type", "status").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("calculation_type").asc_nulls_last(), F.col("status").asc_nulls_last()))


STATUS_BY_TYPE_SQL = """
SELECT calculation_type, status, count(*) AS count FROM calculations GROUP BY ALL
"""

# --------------------------------------------------------------------------- statistics


def _stats_columns(value):
    v = usable_double(value)
    return [
        F.count(F.lit(1)).alias("count"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
    ]


def property_stats(props: DataFrame, name: str = "band_gap") -> DataFrame:
    """Count (NULL and NaN included), min, max, mean and sample deviation of one property.

    A global aggregate, so a name without rows still gives one row (count 0).
    """
    return (props.filter(F.col("property_name") == F.lit(name))
            .agg(*_stats_columns(F.col("property_value")))
            .select(F.lit(name).alias("property_name"), "count", "min", "max", "mean", "stddev"))


PROPERTY_STATS_SQL = """
SELECT 'band_gap' AS property_name, count(*) AS count,
       min(v) AS min, max(v) AS max, avg(v) AS mean, stddev_samp(v) AS stddev
FROM (SELECT CASE WHEN isnan(property_value) THEN NULL ELSE CAST(property_value AS DOUBLE) END AS v
      FROM calc_properties WHERE property_name = 'band_gap')
"""


def property_stats_all(props: DataFrame) -> DataFrame:
    """The statistics of :func:`property_stats` for every property name in one pass."""
    return (props.groupBy("property_name").agg(*_stats_columns(F.col("property_value")))
            .orderBy(F.col("property_name").asc_nulls_last()))


PROPERTY_STATS_ALL_SQL = """
SELECT property_name, count(*) AS count, min(v) AS min, max(v) AS max, avg(v) AS mean, stddev_samp(v) AS stddev
FROM (SELECT property_name,
             CASE WHEN isnan(property_value) THEN NULL ELSE CAST(property_value AS DOUBLE) END AS v
      FROM calc_properties)
GROUP BY property_name
"""


def property_histogram(spark: SparkSession, props: DataFrame, name: str = "band_gap", bins: int = 30) -> DataFrame:
    """Equal-width histogram over the observed range, empty bins kept.

    The range is one aggregate row broadcast to the value scan; the bin counts
    are a partial aggregation and are joined back to the ``bins`` bin numbers.
    When min equals max the range is widened to ``[v - 0.5, v + 0.5]``.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    values = (props.filter(F.col("property_name") == F.lit(name))
              .select(usable_double(F.col("property_value")).alias("v"))
              .filter(F.col("v").isNotNull()))
    rng = (values.agg(F.min("v").alias("lo0"), F.max("v").alias("hi0"))
           .filter(F.col("lo0").isNotNull())
           .select(F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
                   F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi")))
    rng = rng.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    counts = (values.crossJoin(F.broadcast(rng))
              .select(F.least(F.floor((F.col("v") - F.col("lo")) / F.col("w")), F.lit(bins - 1)).cast("int").alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(rng))
    return (grid.join(counts, "bin", "left")
            .select("bin",
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_lo"),
                    (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_hi"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
            .orderBy("bin"))


PROPERTY_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(property_value AS DOUBLE) AS v FROM calc_properties
           WHERE property_name = 'band_gap' AND property_value IS NOT NULL AND NOT isnan(property_value)),
r0 AS (SELECT min(v) AS lo0, max(v) AS hi0 FROM v),
r AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0 WHERE lo0 IS NOT NULL),
rw AS (SELECT lo, hi, (hi - lo) / 30.0 AS w FROM r),
c AS (SELECT CAST(least(floor((v - lo) / w), 29) AS INTEGER) AS bin, count(*) AS n FROM v, rw GROUP BY 1)
SELECT CAST(b.bin AS INTEGER) AS bin, lo + b.bin * w AS bin_lo, lo + (b.bin + 1) * w AS bin_hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM (SELECT range AS bin FROM range(30)) b CROSS JOIN rw LEFT JOIN c ON c.bin = b.bin ORDER BY b.bin
"""


def _candidates(calcs: DataFrame, props: DataFrame, name: str) -> DataFrame:
    """Each property row of ``name`` paired with each calculations row of its id."""
    p = (props.filter(F.col("property_name") == F.lit(name))
         .select(F.col("calculation_id").alias("id"), F.col("property_value").cast("double").alias("property_value")))
    c = calcs.select("id", "formula", "smiles")
    return p.join(c, "id")


def lowest_values(calcs: DataFrame, props: DataFrame, name: str = "band_gap", k: int = 5) -> DataFrame:
    """The k lowest values of a property, NaN and NULL last, ties by id, smiles, formula."""
    c = _candidates(calcs, props, name)
    return (c.orderBy(missing_last(F.col("property_value")), F.col("property_value").asc(),
                      F.col("id").asc_nulls_last(), F.col("smiles").asc_nulls_last(), F.col("formula").asc_nulls_last())
            .limit(k).select("formula", "smiles", "property_value", "id"))


LOWEST_VALUES_SQL = """
SELECT c.formula, c.smiles, CAST(p.property_value AS DOUBLE) AS property_value, c.id
FROM calc_properties p JOIN calculations c ON c.id = p.calculation_id
WHERE p.property_name = 'band_gap'
ORDER BY (p.property_value IS NULL OR isnan(p.property_value)), p.property_value ASC,
         c.id ASC NULLS LAST, c.smiles ASC NULLS LAST, c.formula ASC NULLS LAST
LIMIT 5
"""


def highest_values(calcs: DataFrame, props: DataFrame, name: str = "band_gap", k: int = 5) -> DataFrame:
    """The k highest values of a property, NaN and NULL last, ties by id, smiles, formula."""
    c = _candidates(calcs, props, name)
    return (c.orderBy(missing_last(F.col("property_value")), F.col("property_value").desc(),
                      F.col("id").asc_nulls_last(), F.col("smiles").asc_nulls_last(), F.col("formula").asc_nulls_last())
            .limit(k).select("formula", "smiles", "property_value", "id"))


HIGHEST_VALUES_SQL = """
SELECT c.formula, c.smiles, CAST(p.property_value AS DOUBLE) AS property_value, c.id
FROM calc_properties p JOIN calculations c ON c.id = p.calculation_id
WHERE p.property_name = 'band_gap'
ORDER BY (p.property_value IS NULL OR isnan(p.property_value)), p.property_value DESC,
         c.id ASC NULLS LAST, c.smiles ASC NULLS LAST, c.formula ASC NULLS LAST
LIMIT 5
"""


def extremes_per_type(calcs: DataFrame, props: DataFrame, name: str = "band_gap", k: int = 5) -> DataFrame:
    """The k highest usable values of a property within each calculation type.

    Calculation types are few, so each is a hot group: the ranking is salted by
    id (see :func:`chemsift.operators.topk.top_k_per_group`).
    """
    p = (props.filter((F.col("property_name") == F.lit(name)) & usable(F.col("property_value")))
         .select(F.col("calculation_id").alias("id"), F.col("property_value").cast("double").alias("property_value")))
    cand = p.join(calcs.select("id", "formula", "smiles", "calculation_type"), "id")
    order = [F.col("property_value").desc(), F.col("id").asc_nulls_last(),
             F.col("smiles").asc_nulls_last(), F.col("formula").asc_nulls_last()]
    ranked = top_k_per_group(cand, ["calculation_type"], order, k, salt_cols=["id"])
    return (ranked.select("calculation_type", "rank", "id", "formula", "smiles", "property_value")
            .orderBy(F.col("calculation_type").asc_nulls_last(), "rank"))


EXTREMES_PER_TYPE_SQL = """
SELECT calculation_type, CAST(rank AS INTEGER) AS rank, id, formula, smiles, property_value FROM (
  SELECT c.calculation_type, c.id, c.formula, c.smiles, CAST(p.property_value AS DOUBLE) AS property_value,
         row_number() OVER (PARTITION BY c.calculation_type ORDER BY p.property_value DESC,
                            c.id ASC NULLS LAST, c.smiles ASC NULLS LAST, c.formula ASC NULLS LAST) AS rank
  FROM calc_properties p JOIN calculations c ON c.id = p.calculation_id
  WHERE p.property_name = 'band_gap' AND p.property_value IS NOT NULL AND NOT isnan(p.property_value))
WHERE rank <= 5
"""


def screen_by_threshold(calcs: DataFrame, props: DataFrame, name: str = "band_gap", threshold: float = 2.0) -> DataFrame:
    """(formula, smiles, value) of property rows strictly above a 32-bit threshold, highest first.

    Spark orders NaN above every number, so NaN is excluded explicitly.
    """
    p = (props.filter((F.col("property_name") == F.lit(name)) & usable(F.col("property_value"))
                      & (F.col("property_value") > float_threshold(threshold)))
         .select(F.col("calculation_id").alias("id"), F.col("property_value").cast("double").alias("property_value")))
    return (p.join(calcs.select("id", "formula", "smiles"), "id")
            .orderBy(F.col("property_value").desc(), F.col("id").asc_nulls_last(),
                     F.col("smiles").asc_nulls_last(), F.col("formula").asc_nulls_last())
            .select("formula", "smiles", "property_value"))


SCREEN_BY_THRESHOLD_SQL = """
SELECT c.formula, c.smiles, CAST(p.property_value AS DOUBLE) AS property_value
FROM calc_properties p JOIN calculations c ON c.id = p.calculation_id
WHERE p.property_name = 'band_gap' AND NOT isnan(p.property_value) AND p.property_value > CAST(2.0 AS FLOAT)
ORDER BY p.property_value DESC
"""


def multi_property_screen(props: DataFrame, criteria: Sequence[tuple[str, str, float]] = (
        ("band_gap", ">", 2.0), ("formation_energy", "<", 0.0))) -> DataFrame:
    """Calculations whose greatest usable value of each named property passes every criterion.

    One pivot over the requested names gives one row per calculation; a missing
    value fails its criterion.
    """
    names = list(dict.fromkeys(n for n, _, _ in criteria))
    cols = {n: slug(n) for n in names}
    if len(set(cols.values())) != len(cols):
        raise ValueError("property names collide after '/' is replaced by '_'")
    wide = (props.filter(F.col("calculation_id").isNotNull() & F.col("property_name").isin(*names))
            .groupBy(F.col("calculation_id").alias("id"))
            .pivot("property_name", names)
            .agg(F.max(usable_double(F.col("property_value")))))
    wide = wide.select("id", *[F.col(f"`{n}`").alias(cols[n]) for n in names])
    cond = F.lit(True)
    for n, op, t in criteria:
        c = F.col(cols[n])
        limit = float_threshold(t).cast("double")
        if op == ">":
            cond = cond & (c > limit)
        elif op == "<":
            cond = cond & (c < limit)
        else:
            raise ValueError(f"unsupported comparison {op!r}")
        cond = cond & c.isNotNull()
    return wide.filter(cond).orderBy("id")


MULTI_PROPERTY_SCREEN_SQL = """
SELECT * FROM (
  SELECT calculation_id AS id,
         max(CASE WHEN property_name = 'band_gap' AND NOT isnan(property_value) THEN CAST(property_value AS DOUBLE) END) AS band_gap,
         max(CASE WHEN property_name = 'formation_energy' AND NOT isnan(property_value) THEN CAST(property_value AS DOUBLE) END) AS formation_energy
  FROM calc_properties WHERE calculation_id IS NOT NULL AND property_name IN ('band_gap', 'formation_energy')
  GROUP BY calculation_id)
WHERE band_gap > CAST(CAST(2.0 AS FLOAT) AS DOUBLE) AND formation_energy < 0.0
"""

# --------------------------------------------------------------------------- store summaries


def store_summary(calcs: DataFrame, props: DataFrame) -> DataFrame:
    """One row: total, completed, failed, pending (non-NULL, non-terminal) and property rows.

    Each table is scanned once; the two one-row aggregates are cross joined.
    """
    s = F.col("status")
    c = calcs.agg(F.count(F.lit(1)).alias("total"),
                  F.count_if(is_success(s)).alias("completed"),
                  F.count_if(is_failure(s)).alias("failed"),
                  F.count_if(s.isNotNull() & ~s.isin(*TERMINAL)).alias("pending"))
    p = props.agg(F.count(F.lit(1)).alias("properties"))
    return c.crossJoin(p)


STORE_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM calculations) AS total,
       (SELECT count(*) FROM calculations WHERE status = 'COMPLETED') AS completed,
       (SELECT count(*) FROM calculations WHERE status IN ('FAILED', 'ERROR')) AS failed,
       (SELECT count(*) FROM calculations WHERE status NOT IN ('COMPLETED', 'FAILED', 'ERROR')) AS pending,
       (SELECT count(*) FROM calc_properties) AS properties
"""


def recent_completed(calcs: DataFrame, k: int = 5) -> DataFrame:
    """The k latest completed jobs, NULL completion time last, ties by id."""
    return (calcs.filter(is_success(F.col("status")))
            .orderBy(F.col("completion_time").desc_nulls_last(), F.col("id").asc_nulls_last())
            .limit(k).select("id", "formula", "calculation_type", "completion_time"))


RECENT_COMPLETED_SQL = """
SELECT id, formula, calculation_type, completion_time FROM calculations WHERE status = 'COMPLETED'
ORDER BY completion_time DESC NULLS LAST, id ASC NULLS LAST LIMIT 5
"""


def property_names(props: DataFrame) -> DataFrame:
    """Distinct property names in binary order."""
    return props.select("property_name").distinct().orderBy(F.col("property_name").asc_nulls_last())


PROPERTY_NAMES_SQL = """
SELECT DISTINCT property_name FROM calc_properties ORDER BY property_name
"""


def turnaround_stats(calcs: DataFrame) -> DataFrame:
    """Seconds from submission to completion of completed jobs, per calculation type."""
    t = (calcs.filter(is_success(F.col("status")) & F.col("submission_time").isNotNull()
                      & F.col("completion_time").isNotNull())
         .select("calculation_type", seconds_between(F.col("submission_time"), F.col("completion_time")).alias("s")))
    return (t.groupBy("calculation_type")
            .agg(F.count(F.lit(1)).alias("jobs"), F.min("s").alias("min_seconds"), F.avg("s").alias("mean_seconds"),
                 F.max("s").alias("max_seconds"), F.count_if(F.col("s") < 0).alias("negative"))
            .orderBy(F.col("calculation_type").asc_nulls_last()))


TURNAROUND_STATS_SQL = """
SELECT calculation_type, count(*) AS jobs, min(s) AS min_seconds, avg(s) AS mean_seconds, max(s) AS max_seconds,
       count(*) FILTER (WHERE s < 0) AS negative
FROM (SELECT calculation_type,
             (epoch_us(completion_time) - epoch_us(submission_time)) / 1000000.0 AS s
      FROM calculations WHERE status = 'COMPLETED' AND submission_time IS NOT NULL AND completion_time IS NOT NULL)
GROUP BY calculation_type
"""


def daily_completions(calcs: DataFrame) -> DataFrame:
    """Finished jobs per completion day and type, split into completed and failed."""
    s = F.col("status")
    return (calcs.filter(F.col("completion_time").isNotNull() & is_terminal(s))
            .groupBy(F.to_date("completion_time").alias("day"), "calculation_type")
            .agg(F.count_if(is_success(s)).alias("completed"), F.count_if(is_failure(s)).alias("failed"))
            .orderBy("day", F.col("calculation_type").asc_nulls_last()))


DAILY_COMPLETIONS_SQL = """
SELECT CAST(completion_time AS DATE) AS day, calculation_type,
       count(*) FILTER (WHERE status = 'COMPLETED') AS completed,
       count(*) FILTER (WHERE status IN ('FAILED', 'ERROR')) AS failed
FROM calculations WHERE completion_time IS NOT NULL AND status IN ('COMPLETED', 'FAILED', 'ERROR')
GROUP BY ALL
"""


def duplicate_molecule_calcs(calcs: DataFrame) -> DataFrame:
    """Molecules with two or more distinct job ids, how many completed, and the submission span."""
    c = calcs.filter(F.col("smiles").isNotNull() & F.col("id").isNotNull())
    return (c.groupBy("smiles")
            .agg(F.countDistinct("id").alias("calculations"),
                 F.countDistinct(F.when(is_success(F.col("status")), F.col("id"))).alias("completed"),
                 F.min("submission_time").alias("first_submission"),
                 F.max("submission_time").alias("last_submission"))
            .filter(F.col("calculations") >= 2)
            .orderBy("smiles"))


DUPLICATE_MOLECULE_CALCS_SQL = """
SELECT smiles, count(DISTINCT id) AS calculations,
       count(DISTINCT CASE WHEN status = 'COMPLETED' THEN id END) AS completed,
       min(submission_time) AS first_submission, max(submission_time) AS last_submission
FROM calculations WHERE smiles IS NOT NULL AND id IS NOT NULL
GROUP BY smiles HAVING count(DISTINCT id) >= 2
"""


def formula_isomers(calcs: DataFrame) -> DataFrame:
    """Formulas held by at least two distinct molecules."""
    c = calcs.filter(F.col("formula").isNotNull() & F.col("smiles").isNotNull())
    return (c.groupBy("formula")
            .agg(F.countDistinct("smiles").alias("molecules"), F.count(F.lit(1)).alias("calculations"))
            .filter(F.col("molecules") >= 2)
            .orderBy("formula"))


FORMULA_ISOMERS_SQL = """
SELECT formula, count(DISTINCT smiles) AS molecules, count(*) AS calculations
FROM calculations WHERE formula IS NOT NULL AND smiles IS NOT NULL
GROUP BY formula HAVING count(DISTINCT smiles) >= 2
"""


def unit_conflicts(props: DataFrame) -> DataFrame:
    """Property names stored with two or more distinct units, a missing unit counting as one."""
    g = (props.groupBy("property_name")
         .agg(F.array_sort(F.collect_set("units")).alias("units"),
              F.count_if(F.col("units").isNull()).alias("unitless_rows")))
    distinct = F.size("units") + F.when(F.col("unitless_rows") > 0, 1).otherwise(0)
    return (g.withColumn("distinct_units", distinct.cast("long"))
            .filter(F.col("distinct_units") >= 2)
            .select("property_name", "distinct_units", "units", "unitless_rows")
            .orderBy("property_name"))


def property_mean_by_formula(calcs: DataFrame, props: DataFrame, name: str = "band_gap") -> DataFrame:
    """Per formula, the count, mean, min and max of a property's usable values."""
    pairs = calcs.filter(F.col("formula").isNotNull() & F.col("id").isNotNull()).select("formula", "id").distinct()
    p = (props.filter((F.col("property_name") == F.lit(name)) & usable(F.col("property_value")))
         .select(F.col("calculation_id").alias("id"), F.col("property_value").cast("double").alias("v")))
    return (pairs.join(p, "id")
            .groupBy("formula")
            .agg(F.countDistinct("id").alias("calculations"), F.count(F.lit(1)).alias("values"),
                 F.avg("v").alias("mean"), F.min("v").alias("min"), F.max("v").alias("max"))
            .orderBy("formula"))


PROPERTY_MEAN_BY_FORMULA_SQL = """
WITH pairs AS (SELECT DISTINCT formula, id FROM calculations WHERE formula IS NOT NULL AND id IS NOT NULL),
v AS (SELECT pairs.formula, pairs.id, CAST(p.property_value AS DOUBLE) AS v
      FROM pairs JOIN calc_properties p ON p.calculation_id = pairs.id
      WHERE p.property_name = 'band_gap' AND p.property_value IS NOT NULL AND NOT isnan(p.property_value))
SELECT formula, count(DISTINCT id) AS calculations, count(*) AS "values", avg(v) AS mean, min(v) AS min, max(v) AS max
FROM v GROUP BY formula
"""


def approx_distinct_molecules(calcs: DataFrame, log_entries: int = 14) -> DataFrame:
    """Distinct non-NULL smiles per calculation type, estimated by one theta sketch each.

    A sketch keeps up to ``2 ** log_entries`` hashes.  It counts exactly until they are used up and is then off by
    about 1 %.
    """
    sketch = F.theta_sketch_agg("smiles", log_entries)
    return (calcs.groupBy("calculation_type").agg(F.theta_sketch_estimate(sketch).cast("long").alias("molecules"))
            .orderBy(F.col("calculation_type").asc_nulls_last()))


QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def approx_property_quantiles(props: DataFrame, quantiles: Sequence[float] = QUANTILES,
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of every property's usable values (rank error about ``n / accuracy``).

    ``percentile_approx`` merges per-partition quantile sketches, so a property
    holding most rows is still summarised in parallel.
    """
    qs = [float(q) for q in quantiles]
    v = usable_double(F.col("property_value"))
    g = (props.select("property_name", v.alias("v")).filter(F.col("v").isNotNull())
         .groupBy("property_name")
         .agg(F.percentile_approx("v", F.array(*[F.lit(q) for q in qs]), accuracy).alias("values")))
    return (g.select("property_name", F.posexplode("values").alias("i", "value"))
            .select("property_name", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), "value")
            .orderBy("property_name", "q"))


def resubmit_candidates(calcs: DataFrame, queue: DataFrame) -> DataFrame:
    """Molecules that only ever failed and have no job in the queue."""
    queued = queue.select(F.col("job_id").alias("id")).distinct().withColumn("_queued", F.lit(True))
    c = calcs.filter(F.col("smiles").isNotNull()).join(queued, "id", "left")
    failed = is_failure(F.col("status"))
    g = (c.groupBy("smiles")
         .agg(F.countDistinct(F.when(failed & F.col("id").isNotNull(), F.col("id"))).alias("failures"),
              F.max(F.when(failed, F.col("completion_time"))).alias("last_failure"),
              F.max(failed.cast("int")).alias("_any_failed"),
              F.max(is_success(F.col("status")).cast("int")).alias("_any_completed"),
              F.max(F.coalesce(F.col("_queued"), F.lit(False)).cast("int")).alias("_any_queued")))
    return (g.filter((F.col("_any_failed") == 1) & (F.col("_any_completed") == 0) & (F.col("_any_queued") == 0))
            .select("smiles", "failures", "last_failure").orderBy("smiles"))


RESUBMIT_CANDIDATES_SQL = """
SELECT smiles,
       count(DISTINCT CASE WHEN status IN ('FAILED', 'ERROR') THEN id END) AS failures,
       max(CASE WHEN status IN ('FAILED', 'ERROR') THEN completion_time END) AS last_failure
FROM calculations WHERE smiles IS NOT NULL
GROUP BY smiles
HAVING bool_or(coalesce(status IN ('FAILED', 'ERROR'), false))
   AND NOT bool_or(coalesce(status = 'COMPLETED', false))
   AND NOT bool_or(coalesce(id IN (SELECT job_id FROM pending_queue), false))
"""

# --------------------------------------------------------------------------- store integrity


def _dedup_key():
    """Sort key of :func:`store_dedup`: smaller is preferred."""
    def asc(c):
        return F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v"))

    def latest(c):
        return F.struct(F.col(c).isNull().alias("n"), (-ntz_micros(F.col(c))).alias("v"))

    return F.struct(
        (~is_terminal(F.col("status"))).alias("t"),
        latest("completion_time").alias("c"),
        latest("submission_time").alias("s"),
        asc("status").alias("st"), asc("smiles").alias("sm"), asc("inchi").alias("i"),
        asc("formula").alias("f"), asc("calculation_type").alias("ct"),
    )


def store_dedup(calcs: DataFrame) -> DataFrame:
    """One row per non-NULL id: terminal first, then latest completion, latest submission, smallest text.

    A ``min_by`` aggregate, so repeated ids are resolved with a partial
    (map-side) aggregation and no window sort.
    """
    cols = [c for c in calcs.columns]
    row = F.struct(*[F.col(c) for c in cols])
    return (calcs.filter(F.col("id").isNotNull())
            .groupBy("id").agg(F.min_by(row, _dedup_key()).alias("r"))
            .select(*[F.col("r")[c].alias(c) for c in cols]))


STORE_DEDUP_SQL = """
SELECT id, smiles, inchi, formula, calculation_type, status, submission_time, completion_time FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY
      (status IN ('COMPLETED', 'FAILED', 'ERROR')) IS NOT TRUE, completion_time DESC NULLS LAST,
      submission_time DESC NULLS LAST, status ASC NULLS LAST, smiles ASC NULLS LAST, inchi ASC NULLS LAST,
      formula ASC NULLS LAST, calculation_type ASC NULLS LAST) AS rn
  FROM calculations WHERE id IS NOT NULL)
WHERE rn = 1
"""


def constraint_violations(calcs: DataFrame, props: DataFrame) -> DataFrame:
    """NULL ids, repeated ids and orphan property ids of the store.

    One aggregation of ``calcs`` by id gives both the NULL group and the repeated
    ids; property rows are counted per id before the anti join, so the join sees
    one row per property id rather than one per property.
    """
    per_id = calcs.groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
    null_ids = per_id.filter(F.col("id").isNull()).select(F.lit("null_id").alias("kind"), "id", "rows")
    dups = per_id.filter(F.col("id").isNotNull() & (F.col("rows") >= 2)).select(
        F.lit("duplicate_id").alias("kind"), "id", "rows")
    prop_ids = (props.filter(F.col("calculation_id").isNotNull())
                .groupBy(F.col("calculation_id").alias("id")).agg(F.count(F.lit(1)).alias("rows")))
    known = per_id.filter(F.col("id").isNotNull()).select("id")
    orphans = prop_ids.join(known, "id", "left_anti").select(F.lit("orphan_property").alias("kind"), "id", "rows")
    return null_ids.unionByName(dups).unionByName(orphans)


CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'null_id' AS kind, NULL AS id, count(*) AS rows FROM calculations WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'duplicate_id', id, count(*) FROM calculations WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'orphan_property', calculation_id, count(*) FROM calc_properties
WHERE calculation_id IS NOT NULL AND calculation_id NOT IN (SELECT id FROM calculations WHERE id IS NOT NULL)
GROUP BY calculation_id
"""

# --------------------------------------------------------------------------- export


def nest_completed(calcs: DataFrame, props: DataFrame) -> DataFrame:
    """One record per COMPLETED calculations row with its properties as ``name -> {value, units}``.

    A name repeated for one job keeps the greatest (value, units): NaN above
    every number, NULL below.  Maps are built per job after a per-(job, name)
    aggregation, so they hold one entry per property name.
    """
    entry = F.struct(F.col("property_value").cast("double").alias("value"), F.col("units").alias("units"))
    per_name = (props.filter(F.col("calculation_id").isNotNull())
                .groupBy("calculation_id", "property_name").agg(F.max(entry).alias("e")))
    per_job = (per_name.groupBy("calculation_id")
               .agg(F.map_from_entries(F.collect_list(F.struct("property_name", "e"))).alias("properties")))
    done = calcs.filter(is_success(F.col("status"))).select("id", "smiles", "inchi", "formula", "calculation_type")
    empty = F.create_map().cast("map<string,struct<value:double,units:string>>")
    return (done.join(per_job, done["id"] == per_job["calculation_id"], "left")
            .select("id", "smiles", "inchi", "formula", "calculation_type",
                    F.coalesce(F.col("properties"), empty).alias("properties")))
