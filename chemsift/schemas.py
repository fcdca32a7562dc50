"""Declared schemas of every table the jobs read or write.

Nothing is inferred: readers pass these schemas so that a missing column is a
NULL column, and a mistyped file fails loudly instead of silently changing type.
"""

from pyspark.sql import types as T

CALCULATIONS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("smiles", T.StringType()),
    T.StructField("inchi", T.StringType()),
    T.StructField("formula", T.StringType()),
    T.StructField("calculation_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("submission_time", T.TimestampNTZType()),
    T.StructField("completion_time", T.TimestampNTZType()),
])

CALC_PROPERTIES = T.StructType([
    T.StructField("calculation_id", T.StringType()),
    T.StructField("property_name", T.StringType()),
    T.StructField("property_value", T.FloatType()),
    T.StructField("units", T.StringType()),
])

MOLECULE_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line", T.StringType()),
])

STRUCTURES = T.StructType([
    T.StructField("smiles", T.StringType()),
    T.StructField("inchi", T.StringType()),
])

ATOMS = T.StructType([
    T.StructField("smiles", T.StringType()),
    T.StructField("atom_index", T.IntegerType()),
    T.StructField("atomic_number", T.IntegerType()),
    T.StructField("x", T.FloatType()),
    T.StructField("y", T.FloatType()),
    T.StructField("z", T.FloatType()),
])

ELEMENTS = T.StructType([
    T.StructField("atomic_number", T.IntegerType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("atomic_mass", T.DoubleType()),
])

ACKS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("job_id", T.StringType()),
    T.StructField("ack_time", T.TimestampNTZType()),
])

PENDING_QUEUE = T.StructType([
    T.StructField("pos", T.LongType()),
    T.StructField("job_id", T.StringType()),
])

RESPONSES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("job_id", T.StringType()),
    T.StructField("polled_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
    T.StructField("transport_error", T.StringType()),
])

RESULT_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("content", T.StringType()),
])

TABLES = {
    "calculations": CALCULATIONS,
    "calc_properties": CALC_PROPERTIES,
    "molecule_lines": MOLECULE_LINES,
    "structures": STRUCTURES,
    "atoms": ATOMS,
    "elements": ELEMENTS,
    "acks": ACKS,
    "pending_queue": PENDING_QUEUE,
    "responses": RESPONSES,
    "result_files": RESULT_FILES,
}

CALCULATION_COLUMNS = [f.name for f in CALCULATIONS.fields]
PROPERTY_COLUMNS = [f.name for f in CALC_PROPERTIES.fields]
