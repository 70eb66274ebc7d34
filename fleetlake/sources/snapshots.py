"""Feed responses to bronze pings.

A landed response body is parsed once with ``try_parse_json`` into a VARIANT
(no schema inference, no error on bad text), classified by shape, and its
vehicle records exploded into pings. Everything is a JVM expression, so
ingest runs in whole-stage code per task with no Python on executors, in
batch and on a stream alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHAPE_LIST, SHAPE_WRAPPED, SHAPE_SINGLE, SHAPE_INVALID = "list", "wrapped", "single", "invalid"
WRAPPER_KEY = "veiculos"
LARGE_BODY = 16 << 20  # characters; smaller bodies can always be parsed whole

# Feed keys of a vehicle record and the bronze columns they fill.
ID_KEY, ID_FALLBACK_KEY = "codigo", "ordem"
NUMERIC_FIELDS = {"latitude": "latitude", "longitude": "longitude", "speed": "velocidade"}
TEXT_DEFAULT_FIELDS = ["placa", "sentido", "trajeto"]
LINE_KEY, FIX_TIME_KEY = "linha", "dataHora"
FRACTIONAL_ID = rf'"(?:{ID_KEY}|{ID_FALLBACK_KEY})"\s*:\s*-?[0-9]+[.eE]'


def _is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def _field(v: Column, key: str) -> Column:
    """The raw VARIANT of ``key``: SQL NULL when missing, variant null when null."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def _truthy(value: Column) -> Column:
    """Truthiness of a JSON value as a dynamic language reads it: empty text,
    0, false, null, empty containers and a missing key are false."""
    kind = F.schema_of_variant(value)
    as_text = F.try_variant_get(value, "$", "string")
    as_num = F.try_variant_get(value, "$", "double")
    as_bool = F.try_variant_get(value, "$", "boolean")
    as_arr = F.try_variant_get(value, "$", "array<variant>")
    as_obj = F.try_variant_get(value, "$", "map<string,variant>")
    return (F.when(value.isNull(), False)
            .when(kind == "VOID", False)
            .when(kind == "STRING", F.length(as_text) > 0)
            .when(kind == "BOOLEAN", as_bool)
            .when(as_arr.isNotNull(), F.size(as_arr) > 0)
            .when(as_obj.isNotNull(), F.size(as_obj) > 0)
            .when(as_num.isNotNull(), as_num != 0)
            .otherwise(True))


def records_apart(body: Column) -> tuple[Column, Column]:
    """The elements of a list and of a wrapped list, each parsed by itself; NULL
    where the body is no such text. A parsed value holds a body only up to
    some size, but records are small."""
    def parsed(texts: Column) -> Column:
        return F.transform(texts, F.try_parse_json)

    start = F.substr(F.ltrim(F.translate(body, "\n\r\t", "   ")), F.lit(1), F.lit(1))
    return (F.when(start == "[", parsed(F.from_json(body, "array<string>"))),
            F.when(start == "{", parsed(F.from_json(body, f"{WRAPPER_KEY} array<string>")[WRAPPER_KEY])))


def with_shape(snapshots: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_v`` (parsed body), ``_records`` (array of elements), ``shape``,
    ``records``, ``voided`` and ``pings`` to each response row."""
    v = F.try_parse_json(F.col(body))
    df = snapshots.withColumn("_v", v)
    # Only a body too large to be parsed whole is cut into its records first.
    too_large = F.col("_v").isNull() & (F.length(body) > LARGE_BODY)
    large_list, large_inner = (F.when(too_large, records) for records in records_apart(F.col(body)))
    arr = F.coalesce(F.try_variant_get("_v", "$", "array<variant>"), large_list)
    is_obj = _is_object(F.col("_v"))
    inner = F.coalesce(F.try_variant_get("_v", f"$.{WRAPPER_KEY}", "array<variant>"), large_inner)
    wrapped = (is_obj & _field(F.col("_v"), WRAPPER_KEY).isNotNull()) | large_inner.isNotNull()
    shape = (F.when(arr.isNotNull(), SHAPE_LIST).when(wrapped, SHAPE_WRAPPED)
             .when(is_obj, SHAPE_SINGLE).otherwise(SHAPE_INVALID))
    df = df.withColumn("shape", shape)
    elements = (F.when(F.col("shape") == SHAPE_LIST, arr)
                .when(F.col("shape") == SHAPE_WRAPPED, inner)
                .when(F.col("shape") == SHAPE_SINGLE, F.array(F.col("_v"))))
    df = df.withColumn("_records", elements)
    records = F.coalesce(F.size("_records"), F.lit(0)).cast("long")
    records = F.when(F.col("_records").isNull(), F.lit(0).cast("long")).otherwise(records)
    voided = F.coalesce(~F.forall("_records", _is_object), F.lit(False))
    df = df.withColumn("records", records).withColumn("voided", voided)
    pings = F.when(F.col("voided") | (F.col("shape") == SHAPE_INVALID), F.lit(0).cast("long")) \
        .otherwise(F.col("records"))
    return df.withColumn("pings", pings)


def shape_report(snapshots: DataFrame) -> DataFrame:
    """(snapshot_id, shape, records, voided, pings) per response."""
    return with_shape(snapshots).select("snapshot_id", "shape", "records", "voided", "pings")


def is_empty_response(shape: Column, records: Column, v: Column) -> Column:
    """A valid body that yields no ping because its list is empty or its
    wrapper holds null or an empty list."""
    wrapped_value = _field(v, WRAPPER_KEY)
    wrapped_empty = (F.schema_of_variant(wrapped_value) == "VOID") | \
        (F.try_variant_get(v, f"$.{WRAPPER_KEY}", "array<variant>").isNotNull() & (records == 0))
    return ((shape == SHAPE_LIST) & (records == 0)) | ((shape == SHAPE_WRAPPED) & wrapped_empty)


def record_texts(shape: Column, body: Column) -> Column:
    """Each record's JSON text, for bodies with ids such as 90.0, which a parsed
    VARIANT gives as 90; null for all others."""
    texts = (F.when(shape == SHAPE_LIST, F.from_json(body, "array<string>"))
             .when(shape == SHAPE_WRAPPED, F.from_json(body, f"{WRAPPER_KEY} array<string>")[WRAPPER_KEY])
             .when(shape == SHAPE_SINGLE, F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>")))
    return F.when(body.rlike(FRACTIONAL_ID), texts)


def record_to_ping(r: Column, text: Column) -> list[Column]:
    """Bronze columns of one vehicle record (a VARIANT object); ``text`` is the
    record's JSON text, or null where its ids are whole numbers or strings."""
    def id_text(key: str) -> Column:
        written = F.from_json(text, f"{key} string")[key]
        return F.when(written.rlike("^-?[0-9]"), written).otherwise(F.try_variant_get(r, f"$.{key}", "string"))

    vid = F.when(_truthy(_field(r, ID_KEY)), id_text(ID_KEY)).otherwise(id_text(ID_FALLBACK_KEY))
    cols = [vid.alias("vehicle_id"),
            F.try_variant_get(r, f"$.{LINE_KEY}", "string").alias("line")]
    cols += [F.try_variant_get(r, f"$.{key}", "double").alias(name) for name, key in NUMERIC_FIELDS.items()]
    cols.append(F.try_variant_get(r, f"$.{FIX_TIME_KEY}", "bigint").alias("timestamp_gps"))
    for key in TEXT_DEFAULT_FIELDS:
        cols.append(F.when(_field(r, key).isNull(), F.lit(""))
                    .otherwise(F.try_variant_get(r, f"$.{key}", "string")).alias(key))
    cols.append(F.to_json(r).alias("raw_data"))
    return cols


def flatten_snapshots(snapshots: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One ping per vehicle record of each response; bad or voided responses
    yield nothing. ``keep`` names response columns carried onto every ping."""
    keep = keep if keep is not None else ["snapshot_id", "feed", "capture_timestamp"]
    shaped = with_shape(snapshots).where(F.col("pings") > 0)
    shaped = shaped.withColumn("_texts", record_texts(F.col("shape"), F.col("body")))
    exploded = shaped.select(*keep, "_texts", F.posexplode("_records").alias("_at", "_r"))
    return exploded.select(*keep, *record_to_ping(F.col("_r"), F.get("_texts", F.col("_at"))))


def read_landed_responses(spark, path: str, time_pattern: str = r"(\d{8}_\d{6})",
                          time_format: str = "yyyyMMdd_HHmmss") -> DataFrame:
    """Landed feed responses, one file each, as ``(feed, capture_timestamp,
    received_at, body, file_path)``.

    The feed is the file's parent folder; the capture time is read from the
    file name (``time_pattern``/``time_format``) and falls back to the file's
    modification time, which is also ``received_at``. Bodies are read whole,
    so a response is never split across rows.
    """
    return responses_from_text(spark.read.text(path, wholetext=True), time_pattern, time_format)


def responses_from_text(raw: DataFrame, time_pattern: str = r"(\d{8}_\d{6})",
                        time_format: str = "yyyyMMdd_HHmmss") -> DataFrame:
    """Whole-text rows of landed response files (batch or stream) as responses."""
    raw = raw.select(
        F.col("value").alias("body"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("_name"),
        F.col("_metadata.file_modification_time").alias("received_at"))
    stamp = F.regexp_extract("_name", time_pattern, 1)
    named = F.when(stamp != "", F.try_to_timestamp(stamp, F.lit(time_format)))
    feed = F.regexp_extract("file_path", r"([^/]+)/[^/]+$", 1)
    return raw.select(feed.alias("feed"), F.coalesce(named, F.col("received_at")).alias("capture_timestamp"),
                      "received_at", "body", "file_path")


# Response shapes in DuckDB SQL over a ``feed_snapshots`` view, to test the
# VARIANT-based version against: one row per response with its shape, its
# elements as a JSON list, and the pings it yields.
SHAPED_SNAPSHOTS_SQL = r"""
WITH p AS (
  SELECT snapshot_id, feed, capture_timestamp, body, coalesce(json_valid(body), false) AS ok FROM feed_snapshots
), s AS (
  SELECT *, CASE WHEN NOT ok THEN 'invalid'
                 WHEN json_type(body) = 'ARRAY' THEN 'list'
                 WHEN json_type(body) = 'OBJECT' AND json_exists(body, '$.veiculos') THEN 'wrapped'
                 WHEN json_type(body) = 'OBJECT' THEN 'single'
                 ELSE 'invalid' END AS shape
  FROM p
), r AS (
  SELECT *, CASE shape WHEN 'list' THEN json_extract(body, '$[*]')
                       WHEN 'wrapped' THEN CASE WHEN json_type(body, '$.veiculos') = 'ARRAY'
                                                THEN json_extract(body, '$.veiculos[*]') END
                       WHEN 'single' THEN [CAST(body AS JSON)] END AS elems,
            CASE WHEN shape = 'wrapped' THEN json_type(body, '$.veiculos') END AS wrapped_type
  FROM s
), v AS (
  SELECT *, CAST(coalesce(len(elems), 0) AS BIGINT) AS records,
         coalesce(NOT list_bool_and(list_transform(elems, lambda x: json_type(x) = 'OBJECT')), false) AS voided
  FROM r
)
SELECT *, CAST(CASE WHEN shape = 'invalid' OR voided THEN 0 ELSE records END AS BIGINT) AS pings FROM v
"""

SNAPSHOT_SHAPE_REPORT_SQL = ("WITH shaped AS (" + SHAPED_SNAPSHOTS_SQL + ")\n"
                             "SELECT snapshot_id, shape, records, voided, pings FROM shaped")

CAPTURE_SUCCESS_RATE_SQL = ("WITH shaped AS (" + SHAPED_SNAPSHOTS_SQL + r"""), c AS (
  SELECT feed, CAST(capture_timestamp AS DATE) AS capture_date, pings,
         pings > 0 AS usable,
         pings = 0 AND ((shape = 'list' AND records = 0)
                        OR (shape = 'wrapped' AND (wrapped_type = 'NULL'
                                                   OR (wrapped_type = 'ARRAY' AND records = 0))))
           AS empty
  FROM shaped
)
SELECT feed, capture_date, count(*) AS responses, count(*) FILTER (WHERE usable) AS usable,
       count(*) FILTER (WHERE empty) AS empty,
       count(*) - count(*) FILTER (WHERE usable) - count(*) FILTER (WHERE empty) AS failed,
       round(count(*) FILTER (WHERE usable) / count(*) * 100, 2) AS success_pct,
       CAST(sum(pings) AS BIGINT) AS pings
FROM c GROUP BY ALL
""")
