"""Reports over landed change files: inferred types, field first appearance, rescued
fields and a per-file load audit with duplicate-delivery detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.sources import landing
from ledgerflow.storage import shared_dir

FEED_NAMES = list(schemas.FEEDS)


def _object_fields(lines: DataFrame) -> DataFrame:
    """One row per (line, top-level field) of lines holding one JSON object."""
    m = landing.object_fields(F.col("line"))
    objs = lines.withColumn("_m", m).filter(F.col("_m").isNotNull())
    return objs.select("line_id", "feed", "file_name", "file_time", "line", F.explode("_m").alias("field", "value"))


def value_class(line: Column, field: Column, value: Column) -> Column:
    """Kind of a JSON value for type inference.  A number is whole if the line writes it so: 5.0
    and 1e2 are not."""
    kind = F.schema_of_variant(value)
    text = F.variant_get(value, "$", "string")
    whole = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | kind.rlike(r"^DECIMAL\([0-9]+,0\)$")
    integral = whole & ~landing.exact_text(line, field, value, kind).rlike("[.eE]")
    return (F.when(kind == "VOID", None)
            .when(integral, "INT")
            .when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"), "FRAC")
            .when(kind == "BOOLEAN", "BOOL")
            .when((kind == "STRING") & text.rlike(landing.ISO_DATE), "DATE")
            .when((kind == "STRING") & (text.rlike(landing.ISO_TIMESTAMP) | text.rlike(landing.PLAIN_TIMESTAMP)),
                  "TS")
            .when(kind == "STRING", "STR")
            .otherwise("NESTED"))


def feed_schema_inference(lines: DataFrame) -> DataFrame:
    """Per feed and field: a column type decided by all non-null values, and line count."""
    fields = _object_fields(lines).withColumn("cls", value_class(F.col("line"), F.col("field"), F.col("value")))
    agg = fields.groupBy("feed", "field").agg(
        F.count(F.lit(1)).alias("lines_with_field"), F.collect_set("cls").alias("classes"))
    c = F.col("classes")
    only = lambda *names: (F.size(c) > 0) & (F.size(F.array_except(c, F.array(*[F.lit(n) for n in names]))) == 0)
    inferred = (F.when(only("INT"), "BIGINT")
                .when(only("INT", "FRAC"), "DOUBLE")
                .when(only("BOOL"), "BOOLEAN")
                .when(only("DATE"), "DATE")
                .when(only("TS"), "TIMESTAMP")
                .otherwise("STRING"))
    return agg.select("feed", "field", inferred.alias("inferred_type"), "lines_with_field")


def feed_schema_evolution(lines: DataFrame) -> DataFrame:
    """Per feed and field: the first file holding it, whether it is declared, files holding it."""
    fields = _object_fields(lines)
    first = F.min(F.struct("file_time", "file_name"))
    agg = fields.groupBy("feed", "field").agg(first.alias("first"),
                                               F.count_distinct("file_name").alias("files_with_field"))
    declared = F.lit(False)
    for feed in FEED_NAMES:
        names = F.array(*[F.lit(n) for n in schemas.declared_fields(feed)])
        declared = F.when(F.col("feed") == feed, F.array_contains(names, F.col("field"))).otherwise(declared)
    return agg.select("feed", "field", F.col("first.file_time").alias("first_file_time"),
                      F.col("first.file_name").alias("first_file_name"), declared.alias("is_declared"),
                      "files_with_field")


def parsed_all_feeds(lines: DataFrame) -> DataFrame:
    """Non-blank lines of every feed with their parse findings (feed, line_id, flags)."""
    out = None
    for feed in FEED_NAMES:
        p = landing.parse_lines(lines.filter(F.col("feed") == feed), feed).select(
            "line_id", "feed", "file_name", "_is_object", "_unknown", "_bad")
        out = p if out is None else out.unionByName(p)
    return out


def rescued_fields(lines: DataFrame) -> DataFrame:
    """Lines per feed, field and reason (not_json, unknown_field, bad_value)."""
    parsed = parsed_all_feeds(lines)
    issue = lambda reason: (lambda f: F.struct(f.alias("field"), F.lit(reason).alias("reason")))
    issues = F.when(~F.col("_is_object"), F.array(F.struct(F.lit("_raw").alias("field"),
                                                           F.lit("not_json").alias("reason")))).otherwise(
        F.concat(F.transform("_unknown", issue("unknown_field")), F.transform("_bad", issue("bad_value"))))
    exploded = parsed.select("feed", F.explode(issues).alias("i"))
    return exploded.groupBy("feed", F.col("i.field").alias("field"), F.col("i.reason").alias("reason")).agg(
        F.count(F.lit(1)).alias("lines"))


def file_load_audit(lines: DataFrame) -> DataFrame:
    """Per landed file: line counts by kind and the earliest identical earlier delivery.

    Identical files are found with an order-sensitive content fingerprint (count and two
    XOR-combined 64-bit hashes of (line_no, line)), an aggregate that combines map-side, and
    every candidate is then verified line by line with an equi-join on line_no, so no
    file's lines are ever collected into one group.
    """
    cols = ["feed", "file_name", "file_time", "line_no", "line"]
    parsed = None
    for feed in FEED_NAMES:
        p = landing.parse_lines(lines.filter(F.col("feed") == feed).select(*cols), feed).select(
            *cols, "_is_object", "_unknown", "_bad")
        parsed = p if parsed is None else parsed.unionByName(p)
    blank_lines = lines.filter(landing.is_blank(F.col("line"))).select(*cols)
    flagged = parsed.unionByName(blank_lines, allowMissingColumns=True)
    blank = landing.is_blank(F.col("line"))
    rescued = F.col("_is_object") & ((F.size("_unknown") > 0) | (F.size("_bad") > 0))
    per_file = flagged.groupBy("file_name").agg(
        F.max("feed").alias("feed"), F.min("file_time").alias("file_time"),
        F.count(F.lit(1)).alias("line_count"), F.count_if(blank).alias("empty_lines"),
        F.count_if(~blank & ~F.coalesce(F.col("_is_object"), F.lit(False))).alias("bad_lines"),
        F.count_if(F.coalesce(rescued, F.lit(False))).alias("rescued_lines"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit("fingerprint"), "line_no", "line")).alias("h2"))
    # Stored once: the steps below read the summary four times, and parsing is the costly part.
    shared_dir(lines.sparkSession)
    per_file = per_file.checkpoint()
    groups = per_file.groupBy("feed", "line_count", "h1", "h2").agg(
        F.min(F.struct("file_time", "file_name")).alias("earliest"))
    candidates = (per_file.join(groups, ["feed", "line_count", "h1", "h2"])
                  .filter(F.col("earliest.file_name") != F.col("file_name"))
                  .select("file_name", F.col("earliest.file_name").alias("candidate")))
    mine = lines.select("file_name", "line_no", "line")
    theirs = lines.select(F.col("file_name").alias("candidate"), "line_no", F.col("line").alias("other"))
    compared = (candidates.join(mine, "file_name").join(theirs, ["candidate", "line_no"], "left")
                .groupBy("file_name", "candidate")
                .agg(F.count_if(~F.col("line").eqNullSafe(F.col("other"))).alias("mismatches")))
    verified = compared.filter(F.col("mismatches") == 0).select("file_name", F.col("candidate").alias("duplicate_of"))
    return per_file.join(verified, "file_name", "left").select(
        "file_name", "feed", "file_time", "line_count", "empty_lines", "bad_lines", "rescued_lines", "duplicate_of")


def customer_validate_view(raw_customers: DataFrame) -> DataFrame:
    """Narrow, unvalidated view of raw customer changes for inspection."""
    return raw_customers.select("customer_id", "first_name", "last_name", "email", "phone", "op_type", "op_ts",
                                "_file_name")
