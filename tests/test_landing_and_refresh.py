"""Landing of malformed exports, lookups by several keys, and refreshes of changed months."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest

from chainstar.jobs import star, storage
from chainstar.plans.star import fact_from_sources
from chainstar.sources import lookups
from chainstar.sources.csv_export import write_csv_export
from chainstar.sources.landing import land_csv_export, open_landed
from chainstar.sources.raw import load_sources
from chainstar.sources.schemas import RAW_SCHEMAS
from chainstar.sources.storage import new_run_dir
from tests.builders import  table

HEADER = "incident_id,order_id,financial_loss_amount,impact_level,root_cause_category,ingest_seq\n"


def test_malformed_records_are_set_aside(spark, tmp_path):
    """Made-up records, deliberately malformed in several ways."""
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        HEADER + 'I1,O1,n/a,Low,"We\n""at""her",1\nI2,O2,5.0,"a\nb","",2\nI3,O3,x,"a\nb",X,3,x\nI4\n""\n\\N\n')
    (tmp_path / "in" / "b.csv").write_text(HEADER + 'I5,\\N,\\N,"a,b", X ,4\nI6,O2,"",y,x,q\n')
    land_csv_export(spark, str(tmp_path / "in"), "delivery_incidents", str(tmp_path / "out"))
    landed = open_landed(spark, "delivery_incidents", str(tmp_path / "out"))
    assert landed.rows.schema == RAW_SCHEMAS["delivery_incidents"]
    assert sorted(map(tuple, landed.rows.collect())) == [
        ("I2", "O2", Decimal(5), "a\nb", "", 2), ("I5", None, None, "a,b", " X ", 4)]
    assert [r[0] for r in landed.rows.select("order_id").orderBy("order_id").collect()] == [None, "O2"]
    wrong = "wrong_field_count"
    assert Counter(map(tuple, landed.rejects.collect())) == Counter([
        ("I1", "bad_value", "financial_loss_amount", 'I1,O1,n/a,Low,"We\n""at""her",1'),
        ("I3", wrong, None, 'I3,O3,x,"a\nb",X,3,x'), ("I4", wrong, None, "I4"), ("", wrong, None, '""'),
        (None, wrong, None, "\\N"), ("I6", "bad_value", "financial_loss_amount", 'I6,O2,"",y,x,q')])


@pytest.mark.parametrize("name", RAW_SCHEMAS)
def test_sound_exports_land_whole(spark, odd, name):
    base, rows = new_run_dir(spark, "landing-test"), load_sources(spark, odd).table(name)
    write_csv_export(rows, f"{base}/csv")
    landed = land_csv_export(spark, f"{base}/csv", name, f"{base}/landed")
    assert landed.rejects.count() == 0
    assert landed.rows.exceptAll(rows).count() == rows.exceptAll(landed.rows).count() == 0


def test_an_empty_export_lands_empty(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER)
    landed = land_csv_export(spark, str(tmp_path / "a.csv"), "delivery_incidents", str(tmp_path / "out"))
    assert landed.rows.count() == landed.rejects.count() == 0


def scanned_rows(df):
    """Rows that the scan of ``df`` read from the files."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    leaf = plan.collectLeaves().head()
    return leaf.metrics().apply("numOutputRows").value()


def test_lookups_find_all_and_skip_most(spark, sf001):
    orders = star.typed_purchase_orders(spark, sf001)
    stored = lookups.store_for_lookups(orders, new_run_dir(spark, "lookup-test"))
    everything = stored.toPandas()
    assert len(everything) == orders.count() and set(stored.columns) == set(orders.columns)
    rare = everything.groupby("product_id").size().idxmin()
    for column, value in (("order_id", everything.order_id[7]), ("product_id", rare),
                          ("supplier_id", everything.supplier_id.dropna().max()),
                          ("order_date", everything.order_date.max())):
        found = lookups.lookup(stored, column, value)
        wanted = everything[everything[column] == value]
        assert sorted(r.order_id for r in found.collect()) == sorted(wanted.order_id)
        assert scanned_rows(found) < len(everything) * 0.35, column
    for column, value in (("order_id", "none"), ("product_id", None), ("order_date", dt.date(1999, 1, 1))):
        assert lookups.lookup(stored, column, value).count() == 0


def test_orders_without_ids_or_rows_can_be_stored(spark):
    day = dt.date(2024, 1, 1)
    orders = spark.createDataFrame([(None, None, None, day), ("a", " p", None, day), ("a", "p", "s", None)],
                                   "order_id string, product_id string, supplier_id string, order_date date")
    stored = lookups.store_for_lookups(orders, new_run_dir(spark, "lookup-test"))
    assert stored.count() == 3 and lookups.lookup(stored, "product_id", "p").count() == 1
    assert lookups.store_for_lookups(orders.limit(0), new_run_dir(spark, "lookup-test")).count() == 0


def test_last_values_are_looked_up(spark, odd):
    orders = [r.asDict() for r in star.typed_purchase_orders(spark, odd).collect()]
    wanted = Counter()
    for name, column in (("order", "order_id"), ("product", "product_id"), ("supplier", "supplier_id"),
                         ("date", "order_date")):
        last = max(o[column] for o in orders if o[column] is not None)
        wanted.update((name, o["order_id"]) for o in orders if o[column] == last)
    assert Counter((r.lookup, r.order_id) for r in storage.lookup_orders(spark, odd).collect()) == wanted


def month_files(path):
    return {m: sorted(os.listdir(f"{path}/{m}")) for m in os.listdir(path) if "=" in m}
