"""The whole batch job: clean the raw tables once and write every report."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from paylens.operators import reports, trends
from paylens.plans.tables import OrderTables
from paylens.session import remove_own_folder, work_dir
from paylens.sources.report_sink import write_report_csv
from paylens.sources.tables import RAW_CUSTOMERS, RAW_ORDERS, RAW_PAYMENTS, RawTables, table_path

ENRICHED_COLUMNS = ("order_id", "customer_id", "order_date", "amount", "currency", "country",
                    "total_paid_usd")


def materialize_enriched(spark: SparkSession, tables: OrderTables, folder: str) -> DataFrame:
    """Write enriched orders once, with their paid flag, and read them back.

    Every report then reads this table instead of re-running the cleaning and
    the joins, and the written table cuts the lineage: losing an executor
    later costs a re-read, not a re-run of the whole chain.
    """
    tables.enriched.select(*ENRICHED_COLUMNS, "is_paid").write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def build_reports(enriched: DataFrame, payments: DataFrame) -> dict[str, DataFrame]:
    """The thirteen reports of a run, by output name, from one enriched table."""
    orders = enriched.select("order_id", "customer_id", "order_date", "amount", "currency")
    return {
        "daily_revenue_by_country": reports.daily_revenue_by_country(enriched),
        "customer_metrics": reports.customer_metrics(enriched),
        "country_metrics": reports.country_metrics(enriched),
        "order_payment_gap": reports.order_payment_gap(enriched),
        "payment_status_breakdown": reports.payment_status_breakdown(payments, orders),
        "avg_ticket_over_time": reports.avg_ticket_over_time(enriched),
        "customer_spend_segments": reports.customer_spend_segments(enriched),
        "revenue_by_weekday": reports.revenue_by_weekday(enriched),
        "daily_revenue_dod_change": trends.daily_revenue_dod_change(enriched),
        "revenue_moving_avg_7d": trends.revenue_moving_avg_7d(enriched),
        "revenue_by_original_currency": reports.revenue_by_original_currency(enriched),
        "payment_rate": reports.flagged_payment_rate(enriched),
        "repurchase_rate": reports.repurchase_rate(enriched),
    }


def run_etl(spark: SparkSession, tables: OrderTables, output_dir: str, staging_dir: str) -> DataFrame:
    """Clean, enrich once and write every report under ``output_dir``; return what was written.

    Each report replaces the CSV folder ``output_dir/<report>``. The result has one
    row per report and numeric column of it (``measure``): the number of data rows
    and the exact ``total`` of the column, both taken while the report is written.
    """
    staged = f"{staging_dir.rstrip('/')}/enriched-{uuid.uuid4().hex}"
    enriched = materialize_enriched(spark, tables, staged)
    written = []
    for name, report in build_reports(enriched, tables.payments).items():
        rows, totals = write_report_csv(report, f"{output_dir.rstrip('/')}/{name}")
        written += [(name, measure, rows, total) for measure, total in totals.items()]
    remove_own_folder(spark, staged)
    return spark.createDataFrame(written, "report string, measure string, row_count long, total double")


def etl_full_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The batch job over the raw tables in ``source_dir``.

    Reports go to a new folder under the session's shared work folder
    (``spark.checkpoint.dir``).
    """
    base = work_dir(spark, "etl")
    written = run_etl(spark, OrderTables.read(spark, source_dir), f"{base}/reports", f"{base}/staging")
    return written.select("report", "row_count").distinct()


def etl_from_csv(spark: SparkSession, customers: str, orders: str, payments: str, output_dir: str,
                 pattern: str = "*.csv") -> DataFrame:
    """The batch job straight from three folders of CSV files (named like ``pattern``), as the systems deliver them.

    Returns what ``run_etl`` returns. The CSV files are parsed once, into landing tables under
    ``spark.checkpoint.dir`` that the run removes at its end.
    """
    base = work_dir(spark, "etl-csv")
    raw = RawTables.read_csv(spark, customers, orders, payments, pattern)
    for name, table in ((RAW_CUSTOMERS, raw.customers), (RAW_ORDERS, raw.orders), (RAW_PAYMENTS, raw.payments)):
        table.write.parquet(table_path(base, name))
    written = run_etl(spark, OrderTables.read(spark, base), output_dir, f"{base}/staging")
    remove_own_folder(spark, base)
    return written
