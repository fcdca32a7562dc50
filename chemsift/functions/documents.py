"""Parsing of result documents (poll response bodies and archived result files).

Two parses are used, both JVM-side:

- a *lenient* header parse (``from_json``) that, like
  Python's ``json`` module, accepts a bare ``NaN`` and lets a repeated key keep
  its last value.  It decides whether a body is JSON at all and gives the status;
- a *strict* parse (``try_parse_json`` into VARIANT) that refuses ``NaN``,
  ``Infinity`` and repeated keys.  Only strictly valid documents are loaded.

A loadable document also needs a non-empty string ``job_id``, times that parse
and property entries that are numbers, booleans or objects whose ``value`` is a
number, a numeric string, a boolean or null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEADER_SCHEMA = "job_id: string, status: variant, error: string"

# Accepted time text: date, space or 'T', clock time with optional fraction,
# then an optional 'Z' or UTC offset that is dropped (the written clock time is kept).
_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|[+-]\d{2}(:?\d{2})?)?$"

_END = "end of document"


def header(body: Column) -> Column:
    """Lenient parse of the top-level keys needed to classify a response; NULL unless the body is exactly one JSON object.

    The parser stops after one object, so the body is read as the first of two array elements: the second shows that nothing else followed.
    """
    closing = f'{{"job_id":"{_END}"}}'
    read = F.from_json(F.concat(F.lit("["), body, F.lit(f",{closing}]")), f"array<struct<{_HEADER_SCHEMA}>>", {"allowSingleQuotes": "false"})
    whole = F.filter(F.array(read), lambda x: (F.size(x) == 2) & (F.get(x, F.lit(1))["job_id"] == _END))
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def parseable(h: Column) -> Column:
    """True when the lenient parse found one JSON object."""
    return h.isNotNull()


def header_status(h: Column) -> Column:
    """The status value as text: 'UNKNOWN' when the key is missing, NULL for JSON null."""
    s = h["status"]
    text = F.coalesce(F.try_variant_get(s, "$", "string"), F.to_json(s))
    return (F.when(s.isNull(), F.lit("UNKNOWN"))
            .when(F.is_variant_null(s), F.lit(None).cast("string"))
            .otherwise(text))


def strict(body: Column) -> Column:
    """Strict JSON parse into VARIANT; NULL for anything Python-only or malformed, text after the document too.

    The parser stops after one value, so the body is read as the first of two array elements: the second shows that
    nothing else followed.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{_END}"]'))).try_cast("array<variant>")
    whole = F.filter(F.array(wrapped), lambda x: (F.size(x) == 2) & (F.try_variant_get(x[1], "$", "string") == _END))
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_number_kind(kind: Column) -> Column:
    return kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def field(v: Column, path: str) -> Column:
    """A nested field as VARIANT: SQL NULL when missing, variant null for JSON null."""
    return F.try_variant_get(v, path, "variant")


def text_field(v: Column, path: str) -> Column:
    """A nested field as text, NULL when missing or JSON null."""
    return F.try_variant_get(v, path, "string")


def parse_time(text: Column) -> Column:
    """Zone-less timestamp from accepted time text, NULL when it does not parse."""
    date = F.regexp_extract(text, _TIME_PATTERN, 1)
    clock = F.regexp_extract(text, _TIME_PATTERN, 2)
    return F.when(date != "", F.concat_ws(" ", date, clock).try_cast("timestamp_ntz"))


def _time_parts(v: Column, key: str) -> tuple[Column, Column]:
    """(ok, value) for a time key: ok when missing, null or parseable text."""
    x = field(v, f"$.{key}")
    is_text = _kind(x) == "STRING"
    value = F.when(is_text, parse_time(F.try_variant_get(x, "$", "string")))
    ok = x.isNull() | F.is_variant_null(x) | (is_text & value.isNotNull())
    return F.coalesce(ok, F.lit(False)), value


def entry_value(e: Column, strict_shapes: bool) -> Column:
    """Struct(keep, bad, value double, units) for one property entry.

    ``keep``: the entry yields a row; ``bad``: the entry makes the whole document
    invalid (a ``value`` holding a list, an object or non-numeric text).
    """
    kind = _kind(e)
    is_obj = kind.startswith("OBJECT")
    val = field(e, "$.value")
    has_val = is_obj & val.isNotNull()
    vkind = _kind(val)
    val_text = F.try_variant_get(val, "$", "string")
    val_num = (F.when(_is_number_kind(vkind), F.try_variant_get(val, "$", "double"))
               .when(vkind == "BOOLEAN", F.when(F.try_variant_get(val, "$", "boolean"), 1.0).otherwise(0.0))
               .when(vkind == "STRING", F.expr("NULL").cast("double")))
    str_num = F.when(vkind == "STRING", val_text.try_cast("double"))
    obj_value = F.coalesce(val_num, str_num)
    obj_bad = has_val & (vkind.startswith("ARRAY") | vkind.startswith("OBJECT") | ((vkind == "STRING") & str_num.isNull()))
    units_kind = _kind(field(e, "$.units"))
    units = F.when(units_kind == "STRING", F.try_variant_get(e, "$.units", "string"))
    bare_num = _is_number_kind(kind)
    bare_bool = kind == "BOOLEAN"
    bare_value = (F.when(bare_num, F.try_variant_get(e, "$", "double"))
                  .when(bare_bool, F.when(F.try_variant_get(e, "$", "boolean"), 1.0).otherwise(0.0)))
    if strict_shapes:
        keep = has_val & ~obj_bad
        value = F.when(has_val, obj_value)
        out_units = F.when(has_val, units)
    else:
        keep = (has_val & ~obj_bad) | bare_num | bare_bool
        value = F.when(has_val, obj_value).otherwise(bare_value)
        out_units = F.when(has_val, units)
    return F.struct(
        F.coalesce(keep, F.lit(False)).alias("keep"),
        F.coalesce(obj_bad, F.lit(False)).alias("bad"),
        value.cast("double").alias("value"),
        out_units.alias("units"),
    )


def properties_map(v: Column) -> Column:
    """The ``properties`` object as map<string, variant>; empty when missing or null."""
    p = field(v, "$.properties")
    m = F.try_variant_get(p, "$", "map<string,variant>")
    return F.when(p.isNull() | F.is_variant_null(p), F.create_map().cast("map<string,variant>")).otherwise(m)


def document(h: Column, v: Column) -> Column:
    """Everything the loaders need from one body, as a struct.

    ``h`` is the lenient :func:`header` and ``v`` the :func:`strict` parse of the
    same body; :func:`parsed` works out both once.

    Fields: ``parseable`` (lenient), ``status`` (as classified), ``error``,
    ``valid``, ``reason`` (first failed check, NULL when valid), ``job_id``,
    metadata, ``calculation_type``, both times, and ``properties`` as
    map<string, variant> (only meaningful when valid).
    """
    ok_json = parseable(h)
    job = field(v, "$.job_id")
    job_text = F.try_variant_get(job, "$", "string")
    has_job = (_kind(job) == "STRING") & (F.length(job_text) > 0)
    sub_ok, sub = _time_parts(v, "submission_time")
    comp_ok, comp = _time_parts(v, "completion_time")
    props = properties_map(v)
    props_present = field(v, "$.properties")
    props_shape_bad = props_present.isNotNull() & ~F.is_variant_null(props_present) & props.isNull()
    any_bad = F.exists(F.map_values(props), lambda e: entry_value(e, False)["bad"])
    strict_ok = ok_json & v.isNotNull()
    reason = (F.when(~strict_ok, F.lit("not_json"))
              .when(~F.coalesce(has_job, F.lit(False)), F.lit("no_job_id"))
              .when(~(sub_ok & comp_ok), F.lit("bad_time"))
              .when(F.coalesce(props_shape_bad, F.lit(False)) | F.coalesce(any_bad, F.lit(False)), F.lit("bad_value")))
    return F.struct(
        ok_json.alias("parseable"),
        F.when(ok_json, header_status(h)).alias("status"),
        h["error"].alias("error"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        job_text.alias("job_id"),
        text_field(v, "$.status").alias("raw_status"),
        text_field(v, "$.metadata.smiles").alias("smiles"),
        text_field(v, "$.metadata.inchi").alias("inchi"),
        text_field(v, "$.metadata.formula").alias("formula"),
        text_field(v, "$.calculation.type").alias("calculation_type"),
        sub.alias("submission_time"),
        comp.alias("completion_time"),
        props.alias("properties"),
    )


def parsed(body: Column, loadable: Column | None = None) -> Column:
    """The :func:`document` of a body, read once however many fields are used; with ``loadable`` false, only its header counts."""
    v = strict(body) if loadable is None else F.when(loadable, strict(body))
    both = F.array(F.struct(header(body).alias("h"), v.alias("v")))
    return F.get(F.transform(both, lambda x: document(x["h"], x["v"])), F.lit(0))
