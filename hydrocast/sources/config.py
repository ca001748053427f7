"""Parameter files (``config.toml``) to per-cruise parameter tables.

TOML has no Spark reader, so each file's text is parsed by the standard
library's ``tomllib`` inside an Arrow-batched pandas UDF; there is one small
file per cruise.  Everything after parsing (flattening, defaults, overrides,
rule checks, pivots) is DataFrame work.
"""

from __future__ import annotations

import re
import tomllib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from hydrocast.params import DEFAULTS, PARAM_COLUMNS, RULES

ENTRY_TYPE = T.ArrayType(T.StructType([
    T.StructField("section", T.StringType()), T.StructField("key", T.StringType()),
    T.StructField("text", T.StringType()), T.StructField("value", T.DoubleType())]))
PARSED_TYPE = T.StructType([T.StructField("ok", T.BooleanType()), T.StructField("entries", ENTRY_TYPE)])

_NUMBER = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")
_SECTION = re.compile(r"^\s*\[\s*([^\]]+?)\s*\]")
_ASSIGN = re.compile(r"^\s*([A-Za-z0-9_\-]+)\s*=\s*(.*)$")


def _as_number(value) -> float | None:
    if isinstance(value, bool):
        return None
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str) and _NUMBER.match(value):
        return float(value)
    return None


def _written_text(raw: str) -> str:
    """The value as written on its line: quotes and trailing comment removed."""
    raw = raw.strip()
    if raw[:1] in ('"', "'"):
        end = raw.find(raw[0], 1)
        return raw[1:end] if end > 0 else raw[1:]
    return raw.split("#", 1)[0].strip()


def _raw_texts(text: str) -> dict[tuple[str, str], str]:
    section, out = "", {}
    for line in text.splitlines():
        m = _SECTION.match(line)
        if m:
            section = m.group(1)
            continue
        m = _ASSIGN.match(line)
        if m:
            out[(section, m.group(1))] = _written_text(m.group(2))
    return out


def _flatten(table: dict, section: str, raw: dict, out: list) -> None:
    for key, value in table.items():
        if isinstance(value, dict):
            _flatten(value, f"{section}.{key}" if section else key, raw, out)
        else:
            text = raw.get((section, key))
            out.append({"section": section, "key": key,
                        "text": text if text is not None else str(value),
                        "value": _as_number(value)})


def parse_config_text(text: str) -> dict:
    """Parse one file: ``ok`` is False for invalid TOML; ``entries`` lists every
    scalar key with its section, written text and numeric value (NULL if the
    value is not a number; a quoted number counts)."""
    try:
        table = tomllib.loads(text)
    except (tomllib.TOMLDecodeError, TypeError, ValueError):
        return {"ok": False, "entries": []}
    entries: list = []
    _flatten(table, "", _raw_texts(text), entries)
    return {"ok": True, "entries": entries}


@pandas_udf(PARSED_TYPE)
def parse_config(texts: pd.Series) -> pd.DataFrame:
    rows = [parse_config_text(t) if t is not None else {"ok": False, "entries": []} for t in texts]
    return pd.DataFrame({"ok": [r["ok"] for r in rows], "entries": [r["entries"] for r in rows]})


def config_entries(configs: DataFrame) -> DataFrame:
    """Per config file: cruise_id, ok (valid TOML) and one row per key
    (section, key, text, value); invalid files keep one row with NULL key."""
    parsed = configs.select("cruise_id", "path", parse_config("toml").alias("p"))
    return (parsed.select("cruise_id", "path", F.col("p.ok").alias("ok"),
                          F.explode_outer("p.entries").alias("e"))
            .select("cruise_id", "path", "ok", "e.section", "e.key", "e.text", "e.value"))


def repeated_parameters(entries: DataFrame) -> DataFrame:
    """Keys of a valid file that appear in two or more sections (top level counts
    as a section): cruise_id, key, occurrences."""
    return (entries.where(F.col("ok") & F.col("key").isNotNull())
            .groupBy("cruise_id", "key").agg(F.count("*").alias("occurrences"))
            .where(F.col("occurrences") > 1))


def _defaults_column() -> Column:
    return F.array(*[F.struct(F.lit(k).alias("key"), F.lit(str(v)).alias("text"),
                              F.lit(float(v)).alias("value")) for k, v in DEFAULTS.items()])


def parameter_table(configs: DataFrame, bin_size: float | None = None, entries: DataFrame | None = None) -> DataFrame:
    """Effective value of every parameter per cruise: an override beats the
    file, the file beats the default.  Files that are not valid TOML or that
    repeat a key across sections give no rows.  ``entries`` may pass the
    already parsed files (``config_entries``) to avoid parsing them again.

    Columns: cruise_id, key, value, source ('override' | 'file' | 'default'), text."""
    entries = config_entries(configs) if entries is None else entries
    good_files = entries.groupBy("cruise_id").agg(F.bool_and("ok").alias("ok")).where("ok")
    dups = repeated_parameters(entries).select("cruise_id").distinct()
    good = good_files.join(dups, "cruise_id", "left_anti").select("cruise_id")
    rows = entries.where(F.col("key").isNotNull()).join(good, "cruise_id", "left_semi")
    from_file = rows.select("cruise_id", "key", "value", "text", F.lit("file").alias("source"),
                            F.lit(1).alias("prio"))
    defaults = (good.select("cruise_id", F.explode(_defaults_column()).alias("d"))
                .select("cruise_id", "d.key", "d.value", "d.text", F.lit("default").alias("source"),
                        F.lit(2).alias("prio")))
    parts = from_file.unionByName(defaults)
    if bin_size is not None:
        override = good.select("cruise_id", F.lit("BIN_SIZE_METERS").alias("key"),
                               F.lit(float(bin_size)).alias("value"), F.lit(str(bin_size)).alias("text"),
                               F.lit("override").alias("source"), F.lit(0).alias("prio"))
        parts = parts.unionByName(override)
    best = F.min_by(F.struct("value", "source", "text"), F.col("prio"))
    return (parts.groupBy("cruise_id", "key").agg(best.alias("b"))
            .select("cruise_id", "key", "b.value", "b.source", "b.text"))


def parameter_violations(params: DataFrame) -> DataFrame:
    """Every breach of the numeric parameter rules, per cruise, from an
    effective parameter table.  Columns: cruise_id, key, value_text, rule."""
    rules = F.create_map(*[x for k, r in RULES.items() for x in (F.lit(k), F.lit(r))])
    v = F.col("value")
    rule = F.col("rule")
    ok = (F.when(rule == "> 0", v > 0)
          .when(rule == ">= 0", v >= 0)
          .when(rule == "integer >= 1", F.when(v >= 0, F.floor(v)).otherwise(F.ceil(v)) >= 1))
    return (params.withColumn("rule", rules[F.col("key")])
            .where(rule.isNotNull() & ~F.coalesce(ok, F.lit(False)))
            .select("cruise_id", "key", F.col("text").alias("value_text"), "rule"))


def parameter_columns(params: DataFrame) -> DataFrame:
    """One row per cruise with one lower-case column per default parameter."""
    wide = params.groupBy("cruise_id").pivot("key", list(DEFAULTS)).agg(F.first("value"))
    return wide.select("cruise_id", *[F.col(k).alias(k.lower()) for k in DEFAULTS])


__all__ = ["PARAM_COLUMNS", "config_entries", "parameter_columns", "parameter_table",
           "parameter_violations", "parse_config_text", "repeated_parameters"]
