"""Generated small inputs checked against plain-Python statements of the rules."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chainstar.functions.text import title_case
from chainstar.operators.integrity import drop_orphans
from chainstar.operators.repair import type_and_repair_orders

from tests.builders import table

SETTINGS = settings(max_examples=25, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.sampled_from(["a", "b", "c", " a", None])


@SETTINGS
@given(child=st.lists(keys, max_size=6), parent=st.lists(keys, max_size=4))
def test_orphans_follow_not_in(spark, child, parent):
    c = spark.createDataFrame([(i, k) for i, k in enumerate(child)], "i int, k string")
    p = spark.createDataFrame([(k,) for k in parent], "k string")
    got = sorted(r.i for r in drop_orphans(c, p, "k").collect())
    keep = [i for i, k in enumerate(child)
            if parent and (k is None or None in parent or k in parent)]
    assert got == keep


def py_title(text):
    if text is None:
        return None
    out, prev_word = [], False
    for ch in text:
        word = ch.isalpha() or ch.isdecimal()
        out.append(ch.upper() if word and not prev_word else ch.lower() if word else ch)
        prev_word = word
    return "".join(out)


@SETTINGS
@given(st.one_of(st.none(), st.text(alphabet="abcXYZ-' .1éŁő_", max_size=12)))
def test_title_case_matches_rule(spark, text):
    df = spark.createDataFrame([(text,)], "c string")
    assert df.select(title_case("c").alias("t")).first().t == py_title(text)


date_texts = st.sampled_from([None, "", "2024-01-01", "2024-01-05", "2024-01-10",
                              "2024-01-05 08:30:00", "2023-12-31 00:00:00"])


def _date(text):
    return None if text in (None, "") else dt.date.fromisoformat(text[:10])


def py_repair(row):
    od, pd, ad = (_date(row[k]) for k in ("order_date", "promised_delivery_date",
                                          "actual_delivery_date"))
    qd, qo, ship = row["quantity_damaged"], row["quantity_ordered"], row["shipping_cost"]
    guard = ((qd is not None and qo is not None and qd > qo)
             or (ship is not None and ship < 0)
             or (row["promised_delivery_date"] not in (None, "")
                 and row["order_date"] not in (None, "")))
    new_pd, new_ad = pd, ad
    if guard and od is not None:
        if pd is not None and pd < od:
            new_pd = od + dt.timedelta(days=7)
        if ad is not None and ad < od:
            new_ad = pd
    if guard:
        qd = 0 if qd is None else qd
        ship = Decimal(0) if ship is None else ship
    return (od, new_pd, new_ad, qd, ship)


order_rows = st.fixed_dictionaries({
    "order_date": date_texts, "promised_delivery_date": date_texts,
    "actual_delivery_date": date_texts,
    "quantity_ordered": st.one_of(st.none(), st.integers(0, 5)),
    "quantity_damaged": st.one_of(st.none(), st.integers(0, 7)),
    "shipping_cost": st.one_of(st.none(), st.sampled_from([Decimal(-5), Decimal(0),
                                                           Decimal("2.5")])),
})


@SETTINGS
@given(st.lists(order_rows, min_size=1, max_size=6))
def test_order_repair_matches_rule(spark, rows):
    df = table(spark, "purchase_orders", [dict(r, order_id=f"O{i}") for i, r in enumerate(rows)])
    got = {r.order_id: (r.order_date, r.promised_delivery_date, r.actual_delivery_date,
                        r.quantity_damaged, r.shipping_cost)
           for r in type_and_repair_orders(df).collect()}
    for i, r in enumerate(rows):
        assert got[f"O{i}"] == py_repair(r)
