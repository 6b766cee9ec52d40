"""The full batch run: thirteen reports from tables and from CSV files. All values are made up for the tests."""

from __future__ import annotations

import csv
from pathlib import Path

from paylens.plans import jobs
from paylens.plans.etl import etl_from_csv, run_etl
from paylens.plans.tables import OrderTables
from paylens.sources.tables import RawTables

REPORTS = {"daily_revenue_by_country", "customer_metrics", "country_metrics", "order_payment_gap", "payment_status_breakdown",
           "avg_ticket_over_time", "customer_spend_segments", "revenue_by_weekday", "daily_revenue_dod_change", "revenue_moving_avg_7d",
           "revenue_by_original_currency", "payment_rate", "repurchase_rate"}


def written(folder: Path) -> dict[str, list[list[str]]]:
    """Header and sorted rows of every report folder."""
    found = {}
    for report in folder.iterdir():
        parts = [list(csv.reader(part.open(newline="", encoding="utf-8"))) for part in sorted(report.glob("part-*.csv"))]
        found[report.name] = [next(part[0] for part in parts if part), *sorted(row for part in parts for row in part[1:])]
    return found


def test_every_report_is_written_with_its_rows_and_totals(spark, data_dir, tmp_path):
    source = f"{data_dir}/sf0.001"
    tables = OrderTables.read(spark, source)
    first = run_etl(spark, tables, str(tmp_path / "out"), str(tmp_path / "staging")).collect()
    files = written(tmp_path / "out")
    assert set(files) == REPORTS == {row["report"] for row in first}
    assert {row["report"]: row["row_count"] for row in first} == {name: len(rows) - 1 for name, rows in files.items()}
    for name in ("daily_revenue_by_country", "payment_rate", "order_payment_gap", "daily_revenue_dod_change"):
        report = getattr(jobs, name)(spark, source)
        assert files[name][0] == report.columns and len(files[name]) - 1 == report.count()
    for row in first:
        column = [r[files[row["report"]][0].index(row["measure"])] for r in files[row["report"]][1:]]
        assert abs(sum(float(value) for value in column if value not in ("", "Infinity", "-Infinity")) - row["total"]) < 1e-3
    again = run_etl(spark, tables, str(tmp_path / "out"), str(tmp_path / "staging")).collect()
    assert again == first and written(tmp_path / "out") == files


def test_reports_from_csv_folders_equal_those_from_tables(spark, tmp_path):
    files = {
        "customers/2023-01-02.csv": 'customer_id,name,country\n1," Ann, ""A""", us \n2,Bo,DE\n',
        "customers/2023-01-03.csv": "country,extra,customer_id,name\nFR,x,2,Bo\n,,1,Ann\n",
        "orders/a.csv": "order_id,customer_id,order_date,amount,currency\no1,1,2023-01-01,10,usd\no2,2,02/01/2023,20,EUR\no2,2,02/01/2023,20,EUR\no3,9,2023-01-01,5,USD\n",
        "payments/a.csv": 'status,currency,paid_amount,order_id,payment_id,note\npaid,USD,10,o1,p1,"two\nlines"\nFAILED,EUR,20,o2,p2,\nPAID,EUR,1.5,o2,p3,\n',
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text, encoding="utf-8")
    load = ("'f' AS src_file", "CAST(n AS LONG) AS src_line", "TIMESTAMP '2023-01-03 00:00:00' AS loaded_at")
    table = lambda names, *rows: spark.createDataFrame([(*row, i) for i, row in enumerate(rows)], f"{names}, n int").selectExpr("*", *load).drop("n")
    raw = RawTables(
        table("customer_id string, name string, country string", ("1", ' Ann, "A"', " us "), ("2", "Bo", "DE"), ("2", "Bo", "FR"), ("1", "Ann", None)),
        table("order_id string, customer_id string, order_date string, amount string, currency string", ("o1", "1", "2023-01-01", "10", "usd"),
              *[("o2", "2", "02/01/2023", "20", "EUR")] * 2, ("o3", "9", "2023-01-01", "5", "USD")),
        table("payment_id string, order_id string, paid_amount string, currency string, status string", ("p1", "o1", "10", "USD", "paid"),
              ("p2", "o2", "20", "EUR", "FAILED"), ("p3", "o2", "1.5", "EUR", "PAID")))
    want = run_etl(spark, OrderTables(raw), str(tmp_path / "tables"), str(tmp_path / "staging")).collect()
    found = etl_from_csv(spark, *[str(tmp_path / name) for name in ("customers", "orders", "payments")], str(tmp_path / "csv")).collect()
    assert found == want and written(tmp_path / "csv") == written(tmp_path / "tables")
    assert written(tmp_path / "csv")["country_metrics"][1:] == [["FR", "1.65", "3.3"], ["US", "10", "10"]]


def test_no_rows_give_empty_reports_with_headers(spark, data_dir, tmp_path):
    raw = RawTables.read(spark, f"{data_dir}/sf0.001")
    empty = OrderTables(RawTables(raw.customers.limit(0), raw.orders.limit(0), raw.payments.limit(0)))
    found = {(row["report"], row["row_count"]) for row in run_etl(spark, empty, str(tmp_path / "out"), str(tmp_path / "staging")).collect()}
    assert {name for name, _ in found} == REPORTS and ("payment_rate", 1) in found and ("customer_spend_segments", 4) in found and ("customer_metrics", 0) in found
