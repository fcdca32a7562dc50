"""Fixed report runs: the analysis run and the post-collection check.

Each section is a small DataFrame; the report is their union as
``(step, section, row)`` with every result row serialised as JSON text, so one
table carries sections of different shapes in their fixed order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemsift.operators import analytics as A
from chemsift.operators import correlation as C
from chemsift.session import run_dir
from chemsift.sources.outputs import export_json_lines
from chemsift.sources.tables import Tables


def _section(step: int, name: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(step).alias("step"), F.lit(name).alias("section"),
                     F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"))


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def analysis_report(spark: SparkSession, data_dir: str, name: str = "band_gap",
                    names: Sequence[str] = C.DEFAULT_NAMES) -> DataFrame:
    """Property list, status summary, one property's statistics, histogram and extremes,
    correlations, and the JSON export of completed calculations, in that order."""
    t = Tables(spark, data_dir)
    calcs, props = t.calculations, t.calc_properties
    exported = export_json_lines(A.nest_completed(calcs, props), f"{run_dir(spark, 'analysis_report')}/export")
    return _union([
        _section(1, "property_counts", A.property_counts(props)),
        _section(2, "status_shares", A.status_shares(calcs)),
        _section(3, "property_stats", A.property_stats(props, name)),
        _section(4, "property_histogram", A.property_histogram(spark, props, name)),
        _section(5, "lowest_values", A.lowest_values(calcs, props, name)),
        _section(6, "highest_values", A.highest_values(calcs, props, name)),
        _section(7, "top_correlations", C.top_correlations(props, names)),
        _section(8, "export", exported),
    ])


def check_results_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store summary counts, the five most recent completed jobs and the distinct property names."""
    t = Tables(spark, data_dir)
    return _union([
        _section(1, "store_summary", A.store_summary(t.calculations, t.calc_properties)),
        _section(2, "recent_completed", A.recent_completed(t.calculations, 5)),
        _section(3, "property_names", A.property_names(t.calc_properties)),
    ])
