"""Store reports as runnable jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chemsift.operators import analytics as A
from chemsift.operators import correlation as C
from chemsift.operators import prepare as P
from chemsift.session import run_dir
from chemsift.sources.outputs import export_json_lines, materialize
from chemsift.sources.store import init_store as _init_store
from chemsift.sources.tables import Tables


def property_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.property_counts(Tables(spark, data_dir).calc_properties)


def calculation_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.calculation_type_counts(Tables(spark, data_dir).calculations)


def status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.status_shares(Tables(spark, data_dir).calculations)


def status_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.status_by_type(Tables(spark, data_dir).calculations)


def property_stats(spark: SparkSession, data_dir: str, name: str = "band_gap") -> DataFrame:
    return A.property_stats(Tables(spark, data_dir).calc_properties, name)


def property_stats_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.property_stats_all(Tables(spark, data_dir).calc_properties)


def property_histogram(spark: SparkSession, data_dir: str, name: str = "band_gap", bins: int = 30) -> DataFrame:
    return A.property_histogram(spark, Tables(spark, data_dir).calc_properties, name, bins)


def lowest_values(spark: SparkSession, data_dir: str, name: str = "band_gap", k: int = 5) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.lowest_values(t.calculations, t.calc_properties, name, k)


def highest_values(spark: SparkSession, data_dir: str, name: str = "band_gap", k: int = 5) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.highest_values(t.calculations, t.calc_properties, name, k)


def extremes_per_type(spark: SparkSession, data_dir: str, name: str = "band_gap", k: int = 5) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.extremes_per_type(t.calculations, t.calc_properties, name, k)


def screen_by_threshold(spark: SparkSession, data_dir: str, name: str = "band_gap",
                        threshold: float = 2.0) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.screen_by_threshold(t.calculations, t.calc_properties, name, threshold)


def multi_property_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.multi_property_screen(Tables(spark, data_dir).calc_properties)


def store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.store_summary(t.calculations, t.calc_properties)


def recent_completed(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return A.recent_completed(Tables(spark, data_dir).calculations, k)


def property_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.property_names(Tables(spark, data_dir).calc_properties)


def turnaround_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.turnaround_stats(Tables(spark, data_dir).calculations)


def daily_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.daily_completions(Tables(spark, data_dir).calculations)


def duplicate_molecule_calcs(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.duplicate_molecule_calcs(Tables(spark, data_dir).calculations)


def formula_isomers(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.formula_isomers(Tables(spark, data_dir).calculations)


def unit_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.unit_conflicts(Tables(spark, data_dir).calc_properties)


def property_mean_by_formula(spark: SparkSession, data_dir: str, name: str = "band_gap") -> DataFrame:
    t = Tables(spark, data_dir)
    return A.property_mean_by_formula(t.calculations, t.calc_properties, name)


def approx_distinct_molecules(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_distinct_molecules(Tables(spark, data_dir).calculations)


def approx_property_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_property_quantiles(Tables(spark, data_dir).calc_properties)


def resubmit_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.resubmit_candidates(t.calculations, t.pending_queue)


def store_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated store, written as a new snapshot of the calculations table."""
    d = A.store_dedup(Tables(spark, data_dir).calculations)
    return materialize(d, f"{run_dir(spark, 'store_dedup')}/calculations")


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.constraint_violations(t.calculations, t.calc_properties)


def nest_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return A.nest_completed(t.calculations, t.calc_properties)


def export_completed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nested completed records as sharded JSON Lines; report records and files."""
    t = Tables(spark, data_dir)
    return export_json_lines(A.nest_completed(t.calculations, t.calc_properties),
                             f"{run_dir(spark, 'export_completed_json')}/completed")


def init_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create any missing store table next to the data folder's tables (none are missing there)."""
    return _init_store(spark, f"{run_dir(spark, 'init_store')}/snapshots", base=data_dir)


def property_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.property_matrix(Tables(spark, data_dir).calc_properties)


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.complete_cases(C.property_matrix(Tables(spark, data_dir).calc_properties))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.correlation_matrix(Tables(spark, data_dir).calc_properties)


def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.top_correlations(Tables(spark, data_dir).calc_properties)


def top_pair_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.top_pair_points(Tables(spark, data_dir).calc_properties)


def correlation_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return C.correlation_by_type(t.calculations, t.calc_properties)


def property_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.property_regression(Tables(spark, data_dir).calc_properties)


def formula_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return P.formula_mismatch(t.calculations, t.atoms, t.elements)


def screen_with_element(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return P.screen_with_element(t.calculations, t.calc_properties, t.atoms, t.elements)


def failure_rate_by_element(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return P.failure_rate_by_element(t.calculations, t.atoms, t.elements)
