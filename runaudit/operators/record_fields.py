"""The fields that structured logs carry, at any depth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runaudit.operators import line_features as LF
from runaudit.operators.session_parts import session_routes
from runaudit.plans.store import materialize

#: What the types of parsed values are called, by how their written type starts.
KINDS = {"OBJECT": "object", "ARRAY": "array", "STRING": "text", "BOOLEAN": "boolean", "VOID": "null"}


def _kind(value: Column) -> Column:
    written = F.schema_of_variant(value)
    kind = F.lit("number")
    for start, name in KINDS.items():
        kind = F.when(written.startswith(start), F.lit(name)).otherwise(kind)
    return kind


def parsed_records(scan_results: DataFrame) -> DataFrame:
    """The valid JSON objects of sessions read as records, parsed once and stored, with
    their session's upper-cased system type. Of a repeated key the last value counts."""
    lines = LF.annotate(scan_results)
    routes = session_routes(lines).where("json_route").select("logscan_id", F.upper("system_type").alias("system"))
    conf, setting = scan_results.sparkSession.conf, "spark.sql.variant.allowDuplicateKeys"
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        return materialize(lines.where("json_valid").join(routes, "logscan_id").select(
            F.col("system").alias("system_type"), "line_timestamp", F.try_parse_json("text").alias("value")))
    finally:
        conf.set(setting, before)


def record_field_history(records: DataFrame) -> DataFrame:
    """Per system type and field (a JSON pointer): how many records have it, how many
    with a value, the kinds of value, and the first and last time. Nested objects are
    entered level by level, arrays are not."""
    spark = records.sparkSession
    level = records.withColumn("field", F.lit(""))
    found = None
    while found is None or not level.isEmpty():
        members = level.lateralJoin(spark.tvf.variant_explode(F.col("value").outer()).select("key", F.col("value").alias("member")))
        name = F.replace(F.replace("key", F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))
        members = members.select("system_type", "line_timestamp", F.concat("field", F.lit("/"), name).alias("field"), F.col("member").alias("value"), _kind(F.col("member")).alias("kind"))
        filled = (F.col("kind") != "null") & ~((F.col("kind") == "text") & (F.variant_get("value", "$", "string") == ""))
        counts = members.groupBy("system_type", "field").agg(
            F.count(F.lit(1)).alias("records"), F.count_if(filled).alias("filled"), F.array_sort(F.collect_set("kind")).alias("types"),
            F.min("line_timestamp").alias("first_seen"), F.max("line_timestamp").alias("last_seen"),
        )
        found = counts if found is None else found.unionByName(counts)
        level = materialize(members.where("kind = 'object'").drop("kind"))
    return found
