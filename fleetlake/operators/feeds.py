"""What the feeds deliver: fields and their forms, by day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.session import materialize
from fleetlake.sources.snapshots import with_shape


def feed_field_profile(snapshots: DataFrame) -> DataFrame:
    """How many vehicle records of each feed and day hold each field, and in what
    form: string, number, boolean, null, list, object, or missing.

    A field that a feed ever delivered is followed on all days with records.
    Responses are parsed once; what remains is a few counts per feed and day.
    """
    records = (with_shape(snapshots).where("pings > 0")
               .select("feed", F.to_date("capture_timestamp").alias("capture_date"), F.explode("_records").alias("record")))
    # One entry without a field stands for the record itself.
    fields = F.map_entries(F.try_variant_get("record", "$", "map<string,variant>"))
    forms = F.transform(fields, lambda f: F.struct(f["key"].alias("field"), F.coalesce(F.schema_of_variant(f["value"]), F.lit("VOID")).alias("form")))
    record = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit("").alias("form")))
    form = F.col("entry.form")
    value_type = (F.when(form == "STRING", "string").when(form == "BOOLEAN", "boolean").when(form == "VOID", "null")
                  .when(form.startswith("ARRAY"), "list").when(form.startswith("OBJECT"), "object").otherwise("number"))
    counts = materialize(
        records.select("feed", "capture_date", F.explode(F.concat(forms, record)).alias("entry"))
        .groupBy("feed", "capture_date", F.col("entry.field").alias("field"), value_type.alias("value_type"))
        .agg(F.count("*").alias("records")), "field_counts")
    held = counts.where("field IS NOT NULL")
    days = counts.where("field IS NULL").select("feed", "capture_date", "records")
    known = held.select(F.col("feed").alias("of_feed"), "field").distinct()
    # Every known field starts each day as missing from all records, less those that hold it.
    missing = (days.join(known, F.col("feed").eqNullSafe(F.col("of_feed"))).select("feed", "capture_date", "field", "records")
               .union(held.select("feed", "capture_date", "field", -F.col("records")))
               .groupBy("feed", "capture_date", "field").agg(F.sum("records").alias("records")).where("records > 0"))
    return held.unionByName(missing.withColumn("value_type", F.lit("missing")))
