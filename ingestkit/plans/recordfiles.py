"""Loading landed JSON and CSV record files into one typed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestkit.functions.binary import utf8_text
from ingestkit.functions.envelope import INTEGER_TYPES, parse_body
from ingestkit.operators.filestore import FileStore
from ingestkit.operators.textlines import RANGE_BYTES, numbered_lines
from ingestkit.plans.store import list_tree

HEADER = "id,unit,value"
INTEGER = r"^-?[0-9]+\z"


def _json_fields(text: Column) -> Column:
    """``id, unit, value`` of a JSON object, null unless all three fit."""
    return F.transform(F.array(parse_body(text)), _typed_members)[0]


def _typed_members(value: Column) -> Column:
    member = {name: F.try_variant_get(value, f"$.{name}", "variant") for name in ("id", "unit", "v")}
    kind = {name: F.schema_of_variant(x) for name, x in member.items()}
    fits = (
        F.schema_of_variant(value).startswith("OBJECT")
        & kind["id"].isin(*INTEGER_TYPES)
        & (kind["unit"] == "STRING")
        & kind["v"].isin(*INTEGER_TYPES)
    )
    return F.when(fits, _record(*(F.try_variant_get(member[n], "$", t) for n, t in (("id", "long"), ("unit", "string"), ("v", "long")))))


def _csv_fields(text: Column) -> Column:
    """``id, unit, value`` of three comma-separated fields, null unless they fit."""
    parts = F.split(text, ",", -1)
    first, unit, last = (F.get(parts, F.lit(i)) for i in range(3))
    number = [F.when(x.rlike(INTEGER), x.try_cast("long")) for x in (first, last)]
    fits = (F.size(parts) == 3) & number[0].isNotNull() & number[1].isNotNull()
    return F.when(fits, _record(number[0], unit, number[1]))


def _record(number: Column, unit: Column, value: Column) -> Column:
    return F.struct(number.alias("id"), unit.alias("unit"), value.alias("value"))


def typed_lines(lines: DataFrame) -> DataFrame:
    """``path, line_no, ok, id, unit, value, line`` for ``path, line_no, line``;
    a CSV file's header is left out, ``line`` is null where the line fits."""
    is_csv = F.col("path").endswith(".csv")
    text = lines.withColumn("_text", utf8_text("line"))
    header = is_csv & (F.col("line_no") == 1) & (F.col("_text") == HEADER)
    rows = text.filter(~F.coalesce(header, F.lit(False)))
    rows = rows.withColumn("_record", F.when(is_csv, _csv_fields(F.col("_text"))).otherwise(_json_fields(F.col("_text"))))
    ok = F.col("_record").isNotNull()
    return rows.select("path", "line_no", ok.alias("ok"), "_record.*", F.when(~ok, F.col("line")).alias("line"))


def load_record_files(
    spark: SparkSession, store: FileStore, out: str, root: str = "/landing", range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Load all ``.json`` and ``.csv`` files below ``root`` into the table ``out``.

    ``out`` is partitioned by ``ok``: ``ok=true`` has the typed records,
    ``ok=false`` is the quarantine with path, line number and the line's bytes.
    Returns all rows without the bytes.
    """
    name = F.col("path")
    files = list_tree(spark, store, [root]).filter(~F.col("is_dir") & (name.endswith(".json") | name.endswith(".csv")))
    typed = typed_lines(numbered_lines(files.select("path", "length"), store, f"{out}-lines", range_bytes))
    typed.write.mode("errorifexists").partitionBy("ok").parquet(out)
    return spark.read.schema(typed.schema).parquet(out).select("path", "line_no", "ok", "id", "unit", "value")
