"""Fee lines (``fee_items``, the large side) against hospital master data
(``hospitals``, a small table with several versions per hospital code).

Codes are compared exactly: case and trailing spaces matter and a null code
matches nothing.  One hospital code carries a large share of the fee lines;
the master data is shipped to every executor after a size check, so that
hot code never concentrates in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowkit.operators import aggregate as agg
from flowkit.operators import baskets, history, joins, layout, ordering
from flowkit.operators.side_results import write_observing_sum
from flowkit.sources import catalog, files, records
from flowkit.sources.tables import read_table, table_path
from flowkit.session import open_folder, work_dir


def _fees(spark, folder) -> DataFrame:
    return read_table(spark, folder, "fee_items")


def _hospitals(spark, folder) -> DataFrame:
    return read_table(spark, folder, "hospitals")


def fee_hospital_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every fee line paired with every master-data version of its hospital."""
    fees = _fees(spark, folder).select("hospitalno", "fee_id", "fee_code")
    master = _hospitals(spark, folder).select("hospitalno", "hosp_name", "updated_at")
    return joins.equi_join(fees, master, ["hospitalno"], "inner", broadcast_right=True)


FEE_HOSPITAL_PAIRS_SQL = """
SELECT f.hospitalno, f.fee_id, f.fee_code, h.hosp_name, h.updated_at
FROM fee_items f JOIN hospitals h ON f.hospitalno = h.hospitalno
"""


def fees_and_versions_per_code(spark: SparkSession, folder: str) -> DataFrame:
    """For each hospital code on either side: its fee ids and its version names, both ordered."""
    return joins.cogroup(_fees(spark, folder), _hospitals(spark, folder), "hospitalno",
                         "fee_id", "fee_id", "hosp_name", "updated_at", "fee_ids", "names")


FEES_AND_VERSIONS_PER_CODE_SQL = """
WITH f AS (SELECT hospitalno, list(fee_id ORDER BY fee_id) AS fee_ids FROM fee_items GROUP BY hospitalno),
     h AS (SELECT hospitalno, list(hosp_name ORDER BY updated_at) AS names FROM hospitals GROUP BY hospitalno)
SELECT coalesce(f.hospitalno, h.hospitalno) AS hospitalno,
       coalesce(f.fee_ids, []::BIGINT[]) AS fee_ids, coalesce(h.names, []::VARCHAR[]) AS names
FROM f FULL JOIN h ON f.hospitalno IS NOT DISTINCT FROM h.hospitalno
"""


def fee_lookup_latest_hospital(spark: SparkSession, folder: str) -> DataFrame:
    """Each fee line with the newest version of its hospital from a shipped lookup."""
    fees = _fees(spark, folder).select("fee_id", "hospitalno")
    out = joins.broadcast_lookup(fees, _hospitals(spark, folder), "hospitalno", "updated_at",
                                 ["hosp_name", "level", "city"])
    return out.select("fee_id", "hospitalno", "hosp_name", "level", "city")


_LATEST_HOSPITAL_CTE = """
latest AS (SELECT hospitalno, hosp_name, level, city FROM hospitals
           QUALIFY row_number() OVER (PARTITION BY hospitalno ORDER BY updated_at DESC) = 1)"""

FEE_LOOKUP_LATEST_HOSPITAL_SQL = f"""
WITH {_LATEST_HOSPITAL_CTE}
SELECT f.fee_id, f.hospitalno, l.hosp_name, l.level, l.city
FROM fee_items f LEFT JOIN latest l ON f.hospitalno = l.hospitalno
"""


def fees_of_one_hospital(spark: SparkSession, folder: str, code: str = "H330100") -> DataFrame:
    """Fee lines joined to master data for one hospital code, filtered before the join."""
    fees = _fees(spark, folder).select("fee_id", "hospitalno", "qty")
    master = _hospitals(spark, folder).select("hospitalno", "hosp_name", "updated_at")
    master, _ = joins.checked_broadcast(master.where(F.col("hospitalno") == F.lit(code)))
    pairs = fees.where(F.col("hospitalno") == F.lit(code)).join(master, "hospitalno", "inner")
    return pairs.select("fee_id", "hospitalno", "qty", "hosp_name", "updated_at")


FEES_OF_ONE_HOSPITAL_SQL = """
SELECT f.fee_id, f.hospitalno, f.qty, h.hosp_name, h.updated_at
FROM fee_items f JOIN hospitals h ON f.hospitalno = h.hospitalno
WHERE f.hospitalno = 'H330100'
"""


def fees_enriched_from_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Left join of catalog tables: every fee line with every version of its hospital.

    Both inputs are registered as external catalog tables over their files
    (no copy) and read by name.  The master data is cached, shipped to all
    executors if it is small, and released once the result is written.
    """
    db = "fee_catalog"
    catalog.ensure_database(spark, db, work_dir(spark, "catalog-db"))
    catalog.register_files(spark, f"{db}.fee_items", table_path(folder, "fee_items"))
    catalog.register_files(spark, f"{db}.hospitals", table_path(folder, "hospitals"))
    big = catalog.read_named(spark, f"{db}.fee_items").select("hospitalno", "fee_id", "qty", "unit_price")
    small = catalog.read_named(spark, f"{db}.hospitals").select("hospitalno", "hosp_name", "level", "city")
    out = work_dir(spark, "fees-enriched")
    with layout.kept(small) as master:
        master, _ = joins.checked_broadcast(master)
        big.join(master, "hospitalno", "left").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


FEES_ENRICHED_FROM_CATALOG_SQL = """
SELECT f.hospitalno, f.fee_id, f.qty, f.unit_price, h.hosp_name, h.level, h.city
FROM fee_items f LEFT JOIN hospitals h ON f.hospitalno = h.hospitalno
"""


def fees_enriched_by_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The fee-to-hospital left join as SQL text, with a broadcast hint if the master data is small."""
    _fees(spark, folder).createOrReplaceTempView("fee_lines")
    master = _hospitals(spark, folder).select("hospitalno", "hosp_name", "city")
    master.createOrReplaceTempView("hospital_master")
    hint = "/*+ BROADCAST(b) */" if joins.checked_broadcast(master)[1] else ""
    return spark.sql(f"""
        SELECT {hint} a.fee_id, a.hospitalno, a.fee_code, b.hosp_name, b.city
        FROM fee_lines a LEFT JOIN hospital_master b ON a.hospitalno = b.hospitalno""")


FEES_ENRICHED_BY_SQL_SQL = """
SELECT a.fee_id, a.hospitalno, a.fee_code, b.hosp_name, b.city
FROM fee_items a LEFT JOIN hospitals b ON a.hospitalno = b.hospitalno
"""


def utc_day(ts) -> "F.Column":
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_fees_by_city_level(spark: SparkSession, folder: str) -> DataFrame:
    """Daily line count, amount and refunds per city and level of the newest master data."""
    latest = joins.last_version(_hospitals(spark, folder).select("hospitalno", "updated_at", "city", "level"),
                                "hospitalno", "updated_at").select("hospitalno", "city", "level")
    latest, _ = joins.checked_broadcast(latest)
    fees = _fees(spark, folder).select("hospitalno", "qty", "unit_price", "charged_at")
    enriched = fees.join(latest, "hospitalno", "left").withColumn("day", utc_day(F.col("charged_at")))
    return enriched.groupBy("day", "city", "level").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("qty") * F.col("unit_price")).alias("amount"),
        F.count(F.when(F.col("qty") < 0, 1)).alias("refunds"))


DAILY_FEES_BY_CITY_LEVEL_SQL = f"""
WITH {_LATEST_HOSPITAL_CTE}
SELECT CAST(timezone('UTC', f.charged_at) AS DATE) AS day, l.city, l.level,
       CAST(count(*) AS BIGINT) AS lines, sum(f.qty * f.unit_price) AS amount,
       CAST(count(*) FILTER (WHERE f.qty < 0) AS BIGINT) AS refunds
FROM fee_items f LEFT JOIN latest l ON f.hospitalno = l.hospitalno
GROUP BY 1, 2, 3
"""


def total_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of qty over all fee lines (null for an empty table)."""
    return agg.reduce_all(_fees(spark, folder), "qty", "total_qty")


TOTAL_QUANTITY_SQL = """
SELECT sum(qty) AS total_qty FROM fee_items
"""


def fees_by_price_desc(spark: SparkSession, folder: str) -> DataFrame:
    """All fee lines by unit price, highest first and nulls last, with their 1-based position."""
    df = _fees(spark, folder).select("fee_id", "unit_price")
    ranked = ordering.sort_with_position(df, [F.col("unit_price").desc_nulls_last(), F.col("fee_id").asc()], "seq")
    return ranked.select("seq", "fee_id", "unit_price")


FEES_BY_PRICE_DESC_SQL = """
SELECT CAST(row_number() OVER (ORDER BY unit_price DESC NULLS LAST, fee_id) AS BIGINT) AS seq,
       fee_id, unit_price
FROM fee_items
"""


def cheapest_fees(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    """The ``n`` cheapest priced fee lines, ties by fee id, ranked from 1."""
    df = _fees(spark, folder).select("fee_id", "unit_price").where(F.col("unit_price").isNotNull())
    top = ordering.top_n(df, ["unit_price", "fee_id"], n, rank="rank")
    return top.select(F.col("rank").cast("int"), "fee_id", "unit_price")


CHEAPEST_FEES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY unit_price, fee_id) AS INTEGER) AS rank, fee_id, unit_price
FROM fee_items WHERE unit_price IS NOT NULL ORDER BY unit_price, fee_id LIMIT 4
"""


def fee_codes_with_suffix(spark: SparkSession, folder: str, suffix: str = "-v") -> DataFrame:
    """Keyed pairs (fee_id, fee_code) with the suffix appended to the value."""
    return _fees(spark, folder).select("fee_id", F.concat("fee_code", F.lit(suffix)).alias("code"))


FEE_CODES_WITH_SUFFIX_SQL = """
SELECT fee_id, fee_code || '-v' AS code FROM fee_items
"""


def refund_counts_from_kept_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Refund lines kept in memory, then counted per hospital and per fee code.

    The kept rows feed both aggregates; the combined result is written out
    before the rows are released, so the returned frame does not depend on
    the cache.
    """
    refunds = _fees(spark, folder).where(F.col("qty") < 0).select("hospitalno", "fee_code")
    out = work_dir(spark, "refund-counts")
    with layout.kept(refunds) as kept_rows:
        by_hospital = kept_rows.groupBy("hospitalno").agg(F.count(F.lit(1)).alias("cnt")) \
            .select(F.lit("by_hospital").alias("kind"), F.col("hospitalno").alias("grp"), "cnt")
        by_code = kept_rows.groupBy("fee_code").agg(F.count(F.lit(1)).alias("cnt")) \
            .select(F.lit("by_code").alias("kind"), F.col("fee_code").alias("grp"), "cnt")
        by_hospital.unionByName(by_code).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


REFUND_COUNTS_FROM_KEPT_ROWS_SQL = """
SELECT 'by_hospital' AS kind, hospitalno AS grp, CAST(count(*) AS BIGINT) AS cnt
FROM fee_items WHERE qty < 0 GROUP BY hospitalno
UNION ALL
SELECT 'by_code', fee_code, CAST(count(*) AS BIGINT) FROM fee_items WHERE qty < 0 GROUP BY fee_code
"""


def _write_partition_file(folder: str):
    """Per-partition side effect: one connection (here a file stream) per partition.

    The file is named by the partition number, so a retried task (after a
    lost executor) overwrites its earlier output instead of adding to it.
    """
    def write(rows):
        from pyspark import TaskContext
        filesystem, base = open_folder(folder)
        part = TaskContext.get().partitionId()
        sink = None
        try:
            for r in rows:
                if sink is None:
                    sink = filesystem.open_output_stream(f"{base}/part-{part:05d}.tsv")
                sink.write(f"{r['fee_id']}\t{r['fee_code']}\n".encode("utf-8"))
        finally:
            if sink is not None:
                sink.close()
    return write


def fees_written_per_partition(spark: SparkSession, folder: str) -> DataFrame:
    """A side effect per partition on the executors: each partition written to its own file.

    Stands for writing to an external store with one connection per
    partition; the files are then read back as (fee_id, fee_code).
    """
    out = work_dir(spark, "for-each")
    _fees(spark, folder).select("fee_id", "fee_code").foreachPartition(_write_partition_file(out))
    back = spark.read.option("sep", "\t").schema("fee_id bigint, fee_code string").csv(out)
    return back


FEES_WRITTEN_PER_PARTITION_SQL = """
SELECT fee_id, fee_code FROM fee_items
"""


def fees_stamped_with_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every fee line stamped with the wall-clock time in epoch milliseconds (one value per query)."""
    return _fees(spark, folder).select("fee_id", F.unix_millis(F.current_timestamp()).alias("stamped_ms"))


def total_quantity_observed_while_writing(spark: SparkSession, folder: str) -> DataFrame:
    """The sum of qty, collected as a side result of the pass that writes all fee lines out."""
    total = write_observing_sum(_fees(spark, folder), "qty", work_dir(spark, "observed-fees"), "total_qty")
    return spark.createDataFrame([(total,)], "total_qty double")


TOTAL_QUANTITY_OBSERVED_WHILE_WRITING_SQL = TOTAL_QUANTITY_SQL


def fee_lines_through_text(spark: SparkSession, folder: str) -> DataFrame:
    """Fee lines saved as ``(fee_id,fee_code)`` text, one file per partition, and read back."""
    path = work_dir(spark, "text") + "/fees"
    files.write_lines(_fees(spark, folder), files.tuple_line("fee_id", "fee_code"), path)
    return files.read_lines(spark, path)


FEE_LINES_THROUGH_TEXT_SQL = """
SELECT '(' || fee_id || ',' || fee_code || ')' AS value FROM fee_items
"""


def fees_through_tab_separated(spark: SparkSession, folder: str) -> DataFrame:
    """fee_items written as tab-separated text with a header and read back with its schema."""
    df = _fees(spark, folder)
    path = work_dir(spark, "tsv") + "/fees"
    files.write_delimited(df, path, sep="\t", header=True)
    return files.read_delimited(spark, path, df.schema, sep="\t", header=True)


FEES_THROUGH_TAB_SEPARATED_SQL = """
SELECT * FROM fee_items
"""


def fees_through_nested_records(spark: SparkSession, folder: str) -> DataFrame:
    """One nested record per patient with its fee lines, saved, restored and flattened."""
    df = _fees(spark, folder)
    nested = records.nest(df, "patient_no", ["fee_id", "fee_code", "qty", "unit_price"], "fee_id")
    path = work_dir(spark, "records") + "/patients"
    records.save_records(nested, path)
    return records.flatten(records.load_records(spark, path), "patient_no")


FEES_THROUGH_NESTED_RECORDS_SQL = """
SELECT patient_no, fee_id, fee_code, qty, unit_price FROM fee_items
"""


def fees_through_catalog_tables(spark: SparkSession, folder: str) -> DataFrame:
    """fee_items saved as a managed and an external catalog table, both read back by name."""
    df = _fees(spark, folder)
    catalog.ensure_database(spark, "db", work_dir(spark, "warehouse-db"))
    catalog.save_managed(df, "db.fee_managed")
    catalog.save_external(df, "db.fee_external", work_dir(spark, "external") + "/fee_external")
    managed = catalog.read_named(spark, "db.fee_managed").select(F.lit("managed").alias("kind"), *df.columns)
    external = catalog.read_named(spark, "db.fee_external").select(F.lit("external").alias("kind"), *df.columns)
    return managed.unionByName(external)


FEES_THROUGH_CATALOG_TABLES_SQL = """
SELECT 'managed' AS kind, * FROM fee_items UNION ALL SELECT 'external', * FROM fee_items
"""

def fee_lines_per_hospital_code(spark: SparkSession, folder: str) -> DataFrame:
    """Skew report of the fee lines: lines per hospital code (null a group), its share of
    all lines and its rank, largest first.  Sizes salting and broadcast limits from the data.

    The grand total is one number taken from the per-code counts; the rank is
    a distributed total sort, so no step gathers all codes in one task.
    """
    per_code = _fees(spark, folder).groupBy("hospitalno").agg(F.count(F.lit(1)).alias("lines"))
    total = per_code.agg(F.sum("lines")).first()[0] or 0
    ranked = ordering.sort_with_position(
        per_code, [F.col("lines").desc(), F.col("hospitalno").asc_nulls_first()], "rank")
    return ranked.select("hospitalno", "lines", (F.col("lines") / F.lit(max(total, 1))).alias("share"), "rank")


FEE_LINES_PER_HOSPITAL_CODE_SQL = """
SELECT hospitalno, CAST(count(*) AS BIGINT) AS lines, count(*) / sum(count(*)) OVER () AS share,
       CAST(row_number() OVER (ORDER BY count(*) DESC, hospitalno NULLS FIRST) AS BIGINT) AS rank
FROM fee_items GROUP BY hospitalno
"""


def fees_with_master_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """Every fee line with the hospital master data that was in force when the line was charged."""
    fees = _fees(spark, folder).select("fee_id", "hospitalno", "charged_at")
    return history.as_of_join(fees, _hospitals(spark, folder), "hospitalno", "charged_at", "updated_at",
                              ["hosp_name", "level", "city"]).withColumnRenamed("updated_at", "version_at")


FEES_WITH_MASTER_IN_FORCE_SQL = """
SELECT f.fee_id, f.hospitalno, f.charged_at, h.hosp_name, h.level, h.city, h.updated_at AS version_at
FROM fee_items f ASOF LEFT JOIN hospitals h ON f.hospitalno = h.hospitalno AND f.charged_at >= h.updated_at
"""


def unified_code(code) -> "F.Column":
    """A hospital code without spaces at its ends and with a-z in upper case."""
    return F.translate(F.trim(code), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def load_clean_fees(fees: DataFrame, hospitals: DataFrame, table: str, path: str, quarantine: str) -> None:
    """Load a fee export into the catalog table ``table`` over ``path``, partitioned by month.

    Each fee id is loaded once, with its hospital code in unified form.  Lines
    whose code no hospital has go unchanged to the folder ``quarantine``.  The
    export is taken as the whole list: both targets are replaced, so loading it
    again changes nothing.
    """
    codes, _ = joins.checked_broadcast(hospitals.select(unified_code("hospitalno").alias("_code")).distinct())
    once = fees.dropDuplicates(["fee_id"]).withColumn("_unified", unified_code("hospitalno"))
    known = F.col("_unified") == F.col("_code")
    once.join(codes, known, "left_anti").drop("_unified").write.mode("overwrite").parquet(quarantine)
    month = F.trunc(utc_day("charged_at"), "month")
    good = once.join(codes, known, "left_semi").select(
        *[F.col("_unified").alias(c) if c == "hospitalno" else F.col(c) for c in fees.columns], month.alias("month"))
    catalog.save_external(good.hint("rebalance", "month"), table, path, ["month"])


def clean_fees_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The fee export loaded into a clean catalog table by month, lines of unknown hospitals set aside."""
    run = work_dir(spark, "fee-load")
    catalog.ensure_database(spark, "fee_clean", work_dir(spark, "fee-clean-db"))
    load_clean_fees(_fees(spark, folder), _hospitals(spark, folder), "fee_clean.fee_lines", f"{run}/fee_lines",
                    f"{run}/quarantine")
    return catalog.read_named(spark, "fee_clean.fee_lines")


CLEAN_FEES_BY_MONTH_SQL = """
SELECT fee_id, upper(trim(hospitalno, ' ')) AS hospitalno, patient_no, fee_code, qty, unit_price, charged_at, memo,
       CAST(date_trunc('month', timezone('UTC', charged_at)) AS DATE) AS month
FROM (SELECT DISTINCT ON (fee_id) * FROM fee_items)
WHERE upper(trim(hospitalno, ' ')) IN (SELECT upper(trim(hospitalno, ' ')) FROM hospitals)
"""


def fees_outside_usual_price(spark: SparkSession, folder: str) -> DataFrame:
    """Fee lines that cost less or more than the middle 98 percent of the lines of their charge code.

    Lines without a price are left out; each fee id counts once.
    """
    priced = _fees(spark, folder).where("unit_price is not null and not isnan(unit_price)") \
        .select("fee_id", "hospitalno", "fee_code", "unit_price")
    usual = agg.exact_percentiles(priced.dropDuplicates(["fee_id"]), "fee_code", "unit_price", {"low": 1, "high": 99})
    usual, _ = joins.checked_broadcast(layout.durable_checkpoint(usual))
    # Copies are dropped after the filter, which leaves a fiftieth of the lines to shuffle.
    return priced.join(usual, "fee_code").where("unit_price < low or unit_price > high").dropDuplicates(["fee_id"]) \
        .select("fee_id", "hospitalno", "fee_code", "unit_price", "low", "high")


FEES_OUTSIDE_USUAL_PRICE_SQL = """
WITH once AS (SELECT DISTINCT ON (fee_id) * FROM fee_items WHERE unit_price IS NOT NULL AND NOT isnan(unit_price)),
     ranked AS (SELECT *, count(*) OVER (PARTITION BY fee_code ORDER BY unit_price) AS upto,
                       count(*) OVER (PARTITION BY fee_code) AS n FROM once),
     usual AS (SELECT fee_code, min(unit_price) FILTER (WHERE upto * 100 >= n) AS low,
                      min(unit_price) FILTER (WHERE upto * 100 >= n * 99) AS high FROM ranked GROUP BY fee_code)
SELECT fee_id, hospitalno, fee_code, unit_price, low, high
FROM once JOIN usual USING (fee_code) WHERE unit_price < low OR unit_price > high
"""


def codes_on_the_same_bills(spark: SparkSession, folder: str) -> DataFrame:
    """Charge codes that patients have together, and how much more often than by chance."""
    return baskets.items_together(_fees(spark, folder), "patient_no", "fee_code").withColumnsRenamed({
        "item_a": "code_a", "item_b": "code_b", "owners": "patients", "owners_a": "patients_a", "owners_b": "patients_b"})


CODES_ON_THE_SAME_BILLS_SQL = """
WITH held AS (SELECT DISTINCT patient_no, fee_code FROM fee_items),
     single AS (SELECT fee_code, count(*) AS n FROM held GROUP BY fee_code),
     pairs AS (SELECT a.fee_code AS code_a, b.fee_code AS code_b, count(*) AS patients
               FROM held a JOIN held b ON a.patient_no = b.patient_no AND a.fee_code < b.fee_code GROUP BY 1, 2)
SELECT code_a, code_b, patients, a.n AS patients_a, b.n AS patients_b,
       patients * (SELECT count(DISTINCT patient_no) FROM fee_items) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN single a ON code_a = a.fee_code JOIN single b ON code_b = b.fee_code
"""
