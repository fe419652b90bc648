"""Business-license CSV exports: parse, profile, type, key and load.

The exports arrive as one row per CSV record (export_id, record_no,
record); record 0 of each export is its header.  Every step is a
DataFrame job over all exports at once: the header rows form a small
table (one row per export) joined to the data records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.functions.text import compose_address, slugify, sql_compose_address, sql_slugify
from geoweave.operators.keys import dense_ids, key_violations
from geoweave.session import scratch_path, spread
from geoweave.sources.csv_records import csv_fields, sql_fields

# The 18 columns of a license export, as header slugs, in header order.
LICENSE_COLUMNS = [
    "license_id", "account_number", "legal_name", "doing_business_as_name", "street_number",
    "street_dir", "street_name", "street_type", "unit", "city", "state", "zip_code", "ward",
    "license_type", "issue_date", "expiration_date", "fee_paid", "is_active",
]

# Fields that make up a license's complete address, in order.
LICENSE_ADDRESS_FIELDS = ["street_number", "street_dir", "street_name", "street_type", "unit", "city",
                          "state", "zip_code"]

# Words that read as booleans; the first four are true.
TRUE_WORDS = ["yes", "y", "true", "t"]
FALSE_WORDS = ["no", "n", "false", "f"]

# The sentinel date that marks "no date" and never counts as a date.
SENTINEL_DATE = "9999-12-31"

# Type names in the order they are tried.
TYPE_ORDER = ["boolean", "integer", "float", "datetime", "date", "string"]

_INTEGER = r"^[+-]?[0-9]+$"
_FLOAT = r"(?i)^[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?|nan|inf|infinity)$"
_DATE_PART = r"(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4})"
_TIME_PART = r" [0-9]{2}:[0-9]{2}(?::[0-9]{2})?"
_DATETIME = f"^{_DATE_PART}{_TIME_PART}$"
_DATE = f"^{_DATE_PART}(?:{_TIME_PART})?$"

# Spark datetime patterns for the accepted forms.
_TS_PATTERNS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd HH:mm", "M/d/yyyy HH:mm:ss", "M/d/yyyy HH:mm"]
_DATE_PATTERNS = ["yyyy-MM-dd", "M/d/yyyy"]


# Columns that the loaded tables of all exports share, whatever their types.
LOADED_COLUMNS = "id long, record_no long, complete_address string, address_id long, match_confidence double, export_id long"


def split_exports(exports: DataFrame) -> DataFrame:
    """Every record with its fields and its export's header facts.

    Adds ``fields`` (values, null for empty), ``field_count``,
    ``expected_count`` and ``header_slugs``.
    """
    headers = (exports.where(F.col("record_no") == 0)
               .select("export_id", F.size(csv_fields(F.col("record"))).alias("expected_count"),
                       F.transform(csv_fields(F.col("record")), lambda h: slugify(F.coalesce(h, F.lit(""))))
                       .alias("header_slugs")))
    data = (spread(exports.where((F.col("record_no") >= 1) & (F.col("record") != "")))
            .select("export_id", "record_no", "record", csv_fields(F.col("record")).alias("fields")))
    return (data.join(headers, "export_id")
            .withColumn("field_count", F.size("fields")))


def ragged_rows(exports: DataFrame) -> DataFrame:
    """Data records whose field count differs from their header's."""
    return (split_exports(exports).where(F.col("field_count") != F.col("expected_count"))
            .select("export_id", "record_no", F.col("field_count").cast("int").alias("field_count"),
                    F.col("expected_count").cast("int").alias("expected_count"), "record"))


def parse_records(exports: DataFrame, columns=LICENSE_COLUMNS) -> DataFrame:
    """Well-formed data records, one text column per header position."""
    ok = split_exports(exports).where(F.col("field_count") == F.col("expected_count"))
    return ok.select("export_id", "record_no", *[F.get("fields", i).alias(c) for i, c in enumerate(columns)])


def header_slugs(exports: DataFrame) -> DataFrame:
    headers = exports.where(F.col("record_no") == 0).select("export_id", csv_fields(F.col("record")).alias("h"))
    return (headers.select("export_id", F.posexplode("h").alias("position", "header")).fillna("", ["header"])
            .select("export_id", F.col("position").cast("int").alias("position"), "header",
                    slugify("header").alias("slug")))


def compose_license_address(parsed: DataFrame) -> DataFrame:
    return parsed.select("export_id", "record_no",
                         compose_address(LICENSE_ADDRESS_FIELDS).alias("complete_address"))


def _parse_timestamp(v):
    return F.coalesce(*[F.try_to_timestamp(v, F.lit(p)) for p in _TS_PATTERNS])


def _parse_date_time(v):
    """Timestamp of a date or date-time value in an accepted form, else null.

    The parsers only see values that already have a date's shape: a failed
    parse is far slower than a regular-expression test.
    """
    parsed = F.coalesce(_parse_timestamp(v), *[F.try_to_timestamp(v, F.lit(p)) for p in _DATE_PATTERNS])
    return F.when(v.rlike(_DATE), parsed)


def value_checks(v) -> dict[str, object]:
    """Per value: does it pass each type's rule?  Empty passes all but boolean."""
    empty = v == ""
    no_commas = F.replace(v, F.lit(","), F.lit(""))
    integer = no_commas.rlike(_INTEGER) & (~no_commas.startswith("0") | (no_commas.try_cast("long") == 0))
    ts = _parse_date_time(v)
    not_sentinel = F.to_date(ts) != F.lit(SENTINEL_DATE).cast("date")
    midnight = F.date_trunc("day", ts) == ts
    return {
        "boolean": F.lower(v).isin(TRUE_WORDS + FALSE_WORDS),
        "integer": empty | integer,
        "float": empty | no_commas.rlike(_FLOAT),
        "datetime": empty | (v.rlike(_DATETIME) & ts.isNotNull() & not_sentinel & ~midnight),
        "date": empty | (v.rlike(_DATE) & ts.isNotNull() & not_sentinel),
    }


def infer_types(exports: DataFrame, columns=LICENSE_COLUMNS) -> DataFrame:
    """One inferred type per export and column, from every value.

    Values are unpivoted to (export, position, value) and reduced with one
    ``bool_and`` per type; partial aggregation collapses them map-side, so
    the shuffle carries one row per export, column and task.  A column
    with no rows passes every rule (boolean), an all-empty column first
    passes integer.
    """
    parsed = parse_records(exports, columns)
    long_form = parsed.select("export_id", F.posexplode(F.array(*[F.coalesce(F.col(c), F.lit("")) for c in columns]))
                              .alias("position", "v"))
    checks = value_checks(F.col("v"))
    flags = (long_form.groupBy("export_id", "position")
             .agg(*[F.bool_and(checks[t]).alias(t) for t in TYPE_ORDER[:-1]]))
    slots = (exports.where(F.col("record_no") == 0)
             .select("export_id", F.posexplode(F.array(*[F.lit(c) for c in columns])).alias("position", "_name"))
             .select("export_id", F.col("position").cast("int").alias("position")))
    names = F.array(*[F.lit(c) for c in columns])
    joined = slots.join(flags, ["export_id", "position"], "left")
    chosen = F.lit("string")
    for t in reversed(TYPE_ORDER[:-1]):
        chosen = F.when(F.coalesce(F.col(t), F.lit(True)), F.lit(t)).otherwise(chosen)
    return joined.select("export_id", F.col("position").cast("int").alias("position"),
                         names[F.col("position")].alias("column_name"), chosen.alias("inferred_type"))


def cast_columns(exports: DataFrame, columns=LICENSE_COLUMNS) -> DataFrame:
    """One typed value per record and column, in the column's inferred type."""
    parsed = parse_records(exports, columns)
    types = infer_types(exports, columns)
    long_form = parsed.select("export_id", "record_no",
                              F.posexplode(F.array(*[F.col(c) for c in columns])).alias("position", "v"))
    t = F.col("inferred_type")
    v = F.col("v")
    no_commas = F.replace(v, F.lit(","), F.lit(""))
    ts = _parse_date_time(v)
    return (long_form.join(types, ["export_id", "position"])
            .select("export_id", "record_no", "column_name", "inferred_type",
                    F.when(t == "boolean", F.lower(v).isin(TRUE_WORDS)).alias("bool_value"),
                    F.when(t == "integer", no_commas.try_cast("long")).alias("long_value"),
                    F.when(t == "float", no_commas.try_cast("double")).alias("double_value"),
                    F.when(t == "date", F.to_date(ts)).alias("date_value"),
                    F.when(t == "datetime", F.to_timestamp_ntz(F.date_format(ts, "yyyy-MM-dd HH:mm:ss")))
                    .alias("timestamp_value"),
                    F.when(t == "string", v).alias("string_value")))


def surrogate_ids(exports: DataFrame) -> DataFrame:
    """Dense ids 1..n per export over the parsed records."""
    parsed = parse_records(exports).select("export_id", "record_no", "license_id")
    return dense_ids(parsed, "export_id", "record_no").select("export_id", "record_no", "id")


def license_key_violations(exports: DataFrame, key: str = "license_id") -> DataFrame:
    return key_violations(parse_records(exports), key, ["export_id"]).select("export_id", key, "record_count")


def messy_tables(exports: DataFrame) -> DataFrame:
    """Loaded license rows: dense id, composed address, empty link columns."""
    parsed = parse_records(exports)
    with_ids = dense_ids(parsed, "export_id", "record_no")
    return with_ids.withColumns({
        "complete_address": compose_address(LICENSE_ADDRESS_FIELDS),
        "address_id": F.lit(None).cast("long"),
        "match_confidence": F.lit(None).cast("double"),
    })


def load_exports(exports: DataFrame, target: str, key: str | None = None, link=None) -> DataFrame:
    """Write one typed messy table per export under ``target``/export_id=N; returns the common columns of all of them.

    Each column has the type inferred from its export.  Exports with the same
    types are written together, and each write replaces only the tables of its
    own exports.  ``target``/_types lists the types of each export,
    ``target``/_rejects its records with the wrong field count.
    With a ``key``, an export in which it is null or repeated fails alone: the
    values are listed in ``target``/_key_violations, and its earlier table stays.
    ``link`` may fill address_id and match_confidence of the loaded rows.
    """
    spark = exports.sparkSession
    ragged_rows(exports).write.mode("overwrite").parquet(f"{target}/_rejects")
    table = messy_tables(exports)
    if key is not None:
        license_key_violations(exports, key).write.mode("overwrite").parquet(f"{target}/_key_violations")
        table = table.join(spark.read.parquet(f"{target}/_key_violations").select("export_id").distinct(), "export_id", "left_anti")
    # Parsed once, in a folder of this run, and read by each write.
    parsed = scratch_path(spark, "parsed-exports")
    (table if link is None else link(table)).write.parquet(parsed)
    table = spark.read.parquet(parsed)
    of_export = infer_types(exports).groupBy("export_id").agg(F.array_sort(F.collect_list(F.struct("position", "inferred_type"))).alias("types"))
    of_export.select("export_id", F.col("types.inferred_type").alias("types")).write.mode("overwrite").parquet(f"{target}/_types")
    of_export = spark.read.parquet(f"{target}/_types")
    for row in of_export.select("types").distinct().collect():
        alike = table.join(of_export.where(F.col("types") == F.array(*map(F.lit, row["types"]))).select("export_id"), "export_id", "left_semi")
        (alike.select("export_id", "id", "record_no", *map(typed_column, LICENSE_COLUMNS, row["types"]), "complete_address", "address_id", "match_confidence")
         # Rows of an export lie together, so a task writes files for a few exports instead of one for each.
         .repartitionByRange("export_id", "record_no")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("export_id").parquet(target))
    return spark.read.schema(LOADED_COLUMNS).parquet(target)


def typed_column(name: str, type_name: str):
    v = F.col(name)
    no_commas = F.replace(v, F.lit(","), F.lit(""))
    if type_name == "boolean":
        return F.lower(v).isin(TRUE_WORDS).alias(name)
    if type_name == "integer":
        return no_commas.try_cast("long").alias(name)
    if type_name == "float":
        return no_commas.try_cast("double").alias(name)
    if type_name == "datetime":
        return F.to_timestamp_ntz(F.date_format(_parse_date_time(v), "yyyy-MM-dd HH:mm:ss")).alias(name)
    if type_name == "date":
        return F.to_date(_parse_date_time(v)).alias(name)
    return v.alias(name)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_SPLIT = f"""
WITH h AS (
  SELECT export_id, {sql_fields('record')} AS hf FROM license_exports WHERE record_no = 0
), d AS (
  SELECT export_id, record_no, record, {sql_fields('record')} AS f
  FROM license_exports WHERE record_no >= 1 AND record <> ''
), s AS (
  SELECT d.export_id, d.record_no, d.record, d.f, len(d.f) AS field_count, len(h.hf) AS expected_count
  FROM d JOIN h USING (export_id)
)"""

PARSED_LICENSES_SQL = _SPLIT + "\nSELECT export_id, record_no, " + ", ".join(
    f"f[{i + 1}] AS {c}" for i, c in enumerate(LICENSE_COLUMNS)) + "\nFROM s WHERE field_count = expected_count"

RAGGED_ROWS_SQL = _SPLIT + """
SELECT export_id, record_no, CAST(field_count AS INTEGER) AS field_count,
       CAST(expected_count AS INTEGER) AS expected_count, record
FROM s WHERE field_count <> expected_count"""

HEADER_SLUGS_SQL = f"""
WITH h AS (SELECT export_id, {sql_fields('record')} AS hf FROM license_exports WHERE record_no = 0)
SELECT export_id, CAST(p - 1 AS INTEGER) AS position, coalesce(hf[p], '') AS header,
       {sql_slugify("coalesce(hf[p], '')")} AS slug
FROM h, range(1, len(hf) + 1) t(p)
"""

COMPOSED_LICENSE_ADDRESSES_SQL = f"""
SELECT export_id, record_no, {sql_compose_address(LICENSE_ADDRESS_FIELDS)} AS complete_address
FROM ({PARSED_LICENSES_SQL})
"""

KEY_VIOLATIONS_SQL = f"""
SELECT export_id, license_id, count(*) AS record_count
FROM ({PARSED_LICENSES_SQL})
GROUP BY export_id, license_id HAVING license_id IS NULL OR count(*) > 1
"""

_V = "coalesce(v, '')"
_NC = f"replace({_V}, ',', '')"
_DUCK_TS = ("coalesce(try_strptime(v, '%Y-%m-%d %H:%M:%S'), try_strptime(v, '%Y-%m-%d %H:%M'), "
            "try_strptime(v, '%m/%d/%Y %H:%M:%S'), try_strptime(v, '%m/%d/%Y %H:%M'), "
            "try_strptime(v, '%Y-%m-%d'), try_strptime(v, '%m/%d/%Y'))")
_DUCK_OK_DATE = (f"(regexp_matches(v, '{_DATE}') AND {_DUCK_TS} IS NOT NULL "
                 f"AND CAST({_DUCK_TS} AS DATE) <> DATE '{SENTINEL_DATE}')")

INFERRED_TYPES_SQL = f"""
WITH p AS ({PARSED_LICENSES_SQL}),
v AS (
  SELECT export_id, pos - 1 AS position, coalesce(vals[pos], '') AS v
  FROM (SELECT export_id, [{", ".join(LICENSE_COLUMNS)}] AS vals FROM p), range(1, {len(LICENSE_COLUMNS) + 1}) t(pos)
),
f AS (
  SELECT export_id, position,
    bool_and(lower(v) IN ({", ".join(repr(w) for w in TRUE_WORDS + FALSE_WORDS)})) AS b,
    bool_and(v = '' OR (regexp_matches({_NC}, '{_INTEGER}')
             AND (NOT starts_with({_NC}, '0') OR TRY_CAST({_NC} AS BIGINT) = 0))) AS i,
    bool_and(v = '' OR regexp_matches({_NC}, '{_FLOAT}')) AS fl,
    bool_and(v = '' OR (regexp_matches(v, '{_DATETIME}') AND {_DUCK_OK_DATE}
             AND date_trunc('day', {_DUCK_TS}) <> {_DUCK_TS})) AS dtm,
    bool_and(v = '' OR {_DUCK_OK_DATE}) AS d
  FROM v GROUP BY export_id, position
),
s AS (SELECT export_id, CAST(pos - 1 AS INTEGER) AS position
      FROM license_exports, range(1, {len(LICENSE_COLUMNS) + 1}) t(pos) WHERE record_no = 0)
SELECT s.export_id, s.position, [{", ".join(repr(c) for c in LICENSE_COLUMNS)}][s.position + 1] AS column_name,
  CASE WHEN coalesce(b, true) THEN 'boolean' WHEN coalesce(i, true) THEN 'integer'
       WHEN coalesce(fl, true) THEN 'float' WHEN coalesce(dtm, true) THEN 'datetime'
       WHEN coalesce(d, true) THEN 'date' ELSE 'string' END AS inferred_type
FROM s LEFT JOIN f ON f.export_id = s.export_id AND f.position = s.position
"""
