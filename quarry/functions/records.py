"""Flat records as ordered (key, value) arrays, rendered to and parsed from five text formats.

A record is ``array<struct<key:string, value:string, numeric:boolean>>`` in field order; numeric
values are written bare, text values with each format's quoting. Parsing accepts exactly one flat
record per text and returns the same array shape (``numeric`` false), or null when invalid.
Everything is built from SQL functions, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

FORMATS = ["json", "yaml", "xml", "csv", "toml"]


def record_from_struct(col: Column | str, fields: Sequence[str], numeric: Sequence[str]) -> Column:
    """The present (non-null) fields of a struct, in ``fields`` order, as a record array."""
    c = F.col(col) if isinstance(col, str) else col
    entries = F.array(*[F.struct(F.lit(f).alias("key"), c[f].cast("string").alias("value"),
                                 F.lit(f in numeric).alias("numeric")) for f in fields])
    return F.filter(entries, lambda e: e["value"].isNotNull())


#: Characters that a quoted JSON or TOML string must not hold as such, and how they are written.
STRING_ESCAPES = [("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t"), ("\b", "\\b"), ("\f", "\\f")]


def _json_string(v: Column) -> Column:
    for char, written in STRING_ESCAPES:
        v = F.replace(v, F.lit(char), F.lit(written))
    return F.concat(F.lit('"'), v, F.lit('"'))


def render_record(rec: Column, fmt: Column) -> Column:
    """Record text in ``fmt``: JSON object with ', ' and ': ' separators; YAML ``key: value``
    lines; XML ``<record>`` with one child per field; CSV header line plus one data line
    (values quoted only when they hold a comma, quote or newline); TOML ``key = value`` lines."""
    def each(fn, sep):
        return F.array_join(F.transform(rec, fn), sep)
    js = F.concat(F.lit("{"), each(lambda e: F.concat(_json_string(e["key"]), F.lit(": "),
                                                      F.when(e["numeric"], e["value"]).otherwise(_json_string(e["value"]))), ", "),
                  F.lit("}"))
    yaml = each(lambda e: F.concat(e["key"], F.lit(": "), e["value"]), "\n")
    xml = F.concat(F.lit("<record>"), each(lambda e: F.concat(F.lit("<"), e["key"], F.lit(">"), e["value"],
                                                             F.lit("</"), e["key"], F.lit(">")), ""), F.lit("</record>"))
    csv_cell = lambda v: F.when(v.rlike('[,"\\n]'), F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(v)
    csv = F.concat(each(lambda e: e["key"], ","), F.lit("\n"), each(lambda e: csv_cell(e["value"]), ","))
    toml = each(lambda e: F.concat(e["key"], F.lit(" = "), F.when(e["numeric"], e["value"]).otherwise(_json_string(e["value"]))), "\n")
    return (F.when(fmt == "json", js).when(fmt == "yaml", yaml).when(fmt == "xml", xml)
            .when(fmt == "csv", csv).when(fmt == "toml", toml))


def _entries(keys: Column, values: Column) -> Column:
    return F.transform(F.arrays_zip(keys.alias("k"), values.alias("v")),
                       lambda z: F.struct(z["k"].alias("key"), z["v"].alias("value"), F.lit(False).alias("numeric")))


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda l: F.trim(l) != "")


def _unquote(v: Column) -> Column:
    t = F.trim(v)
    return F.when(t.rlike('^"(.*)"$') | t.rlike("^'(.*)'$"), F.substring(t, F.lit(2), F.length(t) - 2)).otherwise(t)


def parse_record(text: Column, fmt: Column) -> Column:
    """Record array parsed from ``text`` in format ``fmt``; null unless the text is one flat record:
    a strict JSON object of scalars; YAML ``key: value`` lines; TOML ``key = value`` lines; XML with
    one root holding only leaf children; CSV with one header line and one data line."""
    t = F.trim(text)
    # JSON: strict parser; flat means no nested object or array values
    variant = F.try_parse_json(t)
    schema = F.schema_of_variant(variant)
    # the parser stops after the first value; wrapping the text in [ ] makes trailing content an error
    whole = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]"))).isNotNull()
    js_ok = (variant.isNotNull() & whole & schema.startswith("OBJECT<")
             & ~F.substring(schema, 8, 1_000_000).rlike("OBJECT<|ARRAY<"))
    js_map = F.from_json(t, "map<string,string>")
    js = F.when(js_ok, _entries(F.map_keys(js_map), F.map_values(js_map)))
    # YAML and TOML: every non-empty line is one pair
    lines = _lines(text)
    yaml_ok = (F.size(lines) > 0) & F.forall(lines, lambda l: l.rlike(r"^\s*[A-Za-z_][A-Za-z0-9_]*\s*:(\s.*|)$"))
    yaml = F.when(yaml_ok, F.transform(lines, lambda l: F.struct(
        F.trim(F.regexp_extract(l, r"^\s*([^:]+):", 1)).alias("key"),
        _unquote(F.regexp_extract(l, r"^[^:]*:(.*)$", 1)).alias("value"), F.lit(False).alias("numeric"))))
    toml_ok = (F.size(lines) > 0) & F.forall(lines, lambda l: l.rlike(r'^\s*[A-Za-z_][A-Za-z0-9_]*\s*=\s*("[^"]*"|[-+]?[0-9][0-9_.eE+-]*|true|false)\s*$'))
    toml = F.when(toml_ok, F.transform(lines, lambda l: F.struct(
        F.trim(F.regexp_extract(l, r"^\s*([^=]+)=", 1)).alias("key"),
        _unquote(F.regexp_extract(l, r"^[^=]*=(.*)$", 1)).alias("value"), F.lit(False).alias("numeric"))))
    # XML: <root>(<k>v</k>)*</root> with leaf children only
    xml_ok = t.rlike(r"^<([A-Za-z_][\w.-]*)>(\s*<([A-Za-z_][\w.-]*)>[^<]*</\3>)+\s*</\1>$")
    xml = F.when(xml_ok, _entries(F.regexp_extract_all(t, F.lit(r"<([A-Za-z_][\w.-]*)>([^<]*)</\1>"), 1),
                                  F.regexp_extract_all(t, F.lit(r"<([A-Za-z_][\w.-]*)>([^<]*)</\1>"), 2)))
    # CSV: header + one data line, same number of cells (quoted cells may hold commas)
    def cells(line):
        # the scan ends with an empty match at the end of the line unless the line ends in a comma
        found = F.regexp_extract_all(line, F.lit(r'("(?:[^"]|"")*"|[^,]*)(?:,|$)'), 1)
        return F.slice(found, 1, F.size(found) - F.when(line.endswith(","), 0).otherwise(1))

    hcells = cells(F.get(lines, 0))
    rcells = cells(F.get(lines, 1))
    csv_ok = (F.size(lines) == 2) & (F.size(hcells) == F.size(rcells)) & F.forall(hcells, lambda h: F.trim(h) != "")
    csv = F.when(csv_ok, _entries(F.transform(hcells, lambda h: F.trim(h)),
                                  F.transform(rcells, lambda v: F.when(v.startswith('"'), F.replace(F.substring(v, F.lit(2), F.length(v) - 2), F.lit('""'), F.lit('"'))).otherwise(v))))
    out = (F.when(text.isNull(), None).when(fmt == "json", js).when(fmt == "yaml", yaml).when(fmt == "xml", xml)
           .when(fmt == "csv", csv).when(fmt == "toml", toml))
    return out


def record_get(rec: Column, key: str) -> Column:
    """Value of ``key`` in a record array (the first entry with that key), or null."""
    return F.get(F.filter(rec, lambda e: e["key"] == F.lit(key)), 0)["value"]


def _stops(fmt: str) -> list[str]:
    """Stop strings in the order they are tried: the format's own, then the chat-role markers."""
    first = {"json": ["}"], "xml": ["</record>"]}.get(fmt, ["\n<|"])
    return first + ["<|user|>", "<|assistant|>"]


def _cut_after_first_stop(t: Column, fmt: Column) -> Column:
    """Cut right after the first occurrence of the first stop string (list order) present in ``t``."""
    out = t
    for f in ["yaml", "xml", "json"]:
        per = t
        for stop in reversed(_stops(f)):
            pos = F.instr(t, stop)
            per = F.when(pos > 0, F.substring(t, F.lit(1), pos + len(stop) - 1)).otherwise(per)
        out = F.when(fmt == f, per).otherwise(out) if f != "yaml" else per
    return out


def _cut_before(t: Column, word: str) -> Column:
    pos = F.instr(t, word)
    return F.when(pos > 0, F.substring(t, F.lit(1), pos - 1)).otherwise(t)


def trim_generation(df, text: str, fmt: str, out: str = "trimmed", cut_roles: bool = True):
    """Add ``out``: the raw generation cut after the first stop string (in list order) that
    occurs, keeping it; optionally cut before 'user' and then before 'assistant'; cut at the stop
    strings once more; trimmed of white space. Null stays null.

    Stop strings: '}' for json, '</record>' for xml, '\\n<|' for yaml, csv and toml, then
    '<|user|>' and '<|assistant|>' for every format. Each step is its own projection so the
    expression does not grow with the number of steps.
    """
    f = F.col(fmt)
    step = df.withColumn("_g1", _cut_after_first_stop(F.col(text), f))
    if cut_roles:
        step = step.withColumn("_g2", _cut_before(_cut_before(F.col("_g1"), "user"), "assistant"))
    else:
        step = step.withColumn("_g2", F.col("_g1"))
    step = step.withColumn("_g3", _cut_after_first_stop(F.col("_g2"), f))
    return step.withColumn(out, F.regexp_replace("_g3", r"^(?U)\s+|(?U)\s+\z", "")).drop("_g1", "_g2", "_g3")
