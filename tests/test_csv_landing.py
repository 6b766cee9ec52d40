"""Reports straight from folders of CSV files. All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paylens.operators import reports
from paylens.sources.csv_landing import read_landing_csv
from paylens.plans.tables import OrderTables
from paylens.sources.tables import RawTables


def test_reports_from_csv_files_with_different_headers(spark, tmp_path):
    files = {
        "crm drop/a+b.csv": "name,customer_id,country,phone\n\"Ng, Ada\",7,fr,1\nBo,8,it,2\n",
        "crm drop/b.csv": "customer_id,country,name\n7,es,Ada Ng\n",
        "shop/1.csv": "order_id,customer_id,order_date,amount,currency\n70,7,2023-05-02,10,USD\n71,8,2023-05-02,4,EUR\n",
        "pay/1.csv": "status,payment_id,order_id,paid_amount,currency\npaid,P1,70,10,USD\nPAID,P2,71,2,EUR\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    raw = RawTables.read_csv(spark, *(str(tmp_path / folder) for folder in ("crm drop", "shop", "pay")))
    lines = {(row["src_file"], row["src_line"]): row["name"] for row in raw.customers.collect()}
    assert lines == {("a+b.csv", 1): "Ng, Ada", ("a+b.csv", 2): "Bo", ("b.csv", 1): "Ada Ng"}
    rows = reports.daily_revenue_by_country(OrderTables(raw).enriched).collect()
    assert {(row["country"], row["total_orders"], row["total_revenue_usd"]) for row in rows} == {("ES", 1, 10.0), ("IT", 1, 2.2)}


def test_a_header_wider_than_expected_is_an_error(spark, tmp_path):
    (tmp_path / "wide.csv").write_text(",".join(f"c{i}" for i in range(101)) + "\n" + ",".join(map(str, range(101))) + "\n")
    with pytest.raises(Exception, match="more than 100 columns"):
        read_landing_csv(spark, str(tmp_path), ["c100"]).collect()
    assert read_landing_csv(spark, str(tmp_path), ["c100"], most_columns=101).first()["c100"] == "100"


def test_lines_are_parsed_with_as_many_fields_as_headers_have_and_stay_in_place(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b\n1,2\n")
    (tmp_path / "b.csv").write_text("\nb,c,a\n3,4,5,6\n7\n")
    lines = read_landing_csv(spark, str(tmp_path), ["a", "b"])
    assert sorted((row["src_file"], row["src_line"], row["a"], row["b"]) for row in lines.collect()) == [
        ("a.csv", 1, "1", "2"), ("b.csv", 1, "5", "3"), ("b.csv", 2, None, "7")]
    plan = lines._jdf.queryExecution().toString()
    assert "field_2" in plan and "field_3" not in plan
    assert "BuildRight" in plan and "BuildLeft" not in plan


def test_a_header_may_go_on_in_the_next_line(spark, tmp_path):
    (tmp_path / "a.csv").write_text('"x\ny",b,c,"d, e"\n1,2,3,4\n')
    assert read_landing_csv(spark, str(tmp_path), ["c", "d, e"]).select("src_line", "c", "d, e").collect() == [(1, "3", "4")]


def test_names_and_column_places_are_worked_out_once_per_file(spark, tmp_path):
    for day in ("1", "2"):
        (tmp_path / f"day={day}").mkdir()
        (tmp_path / f"day={day}" / "part.csv").write_text("b,a\n1,2\n3,4\n")
    lines = read_landing_csv(spark, str(tmp_path), ["a"], file_name=lambda path: F.regexp_extract(path, "day=([^/]*)/", 1))
    assert sorted((row["src_file"], row["src_line"], row["a"]) for row in lines.collect()) == [
        ("1", 1, "2"), ("1", 2, "4"), ("2", 1, "2"), ("2", 2, "4")]
    of_lines = lines._jdf.queryExecution().optimizedPlan().toString().split("Join ")[0]
    assert "array_position" not in of_lines and "regexp_extract" not in of_lines
