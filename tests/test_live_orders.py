"""Live order attribution against the batch mart over the same rows."""

import random
import tempfile

from touchcredit import schemas
from touchcredit.operators.orders import order_attribution
from touchcredit.streaming.orders import credited_orders, start_order_attribution
from tests.conftest import rows_of

DAY = 86_400_000_000
T0 = 1_774_829_000_000_000


def _row(day, name, source, user="u", value=None):
    t = T0 + int(day * DAY)
    return ("20260330", t, user, "d", name, source, None, None, value, None, None, f"{user}_{t}_{name}")


def _credited(spark, history, deliveries, stops=()):
    """Credit the deliveries one file at a time; the query ends and starts again before those in ``stops``."""
    work = tempfile.mkdtemp(prefix="live-orders-")
    spark.createDataFrame(history, schemas.STAGED_EVENT).write.parquet(f"{work}/history")
    found = []
    for i, rows in enumerate(deliveries, 1):
        spark.createDataFrame(rows, schemas.STAGED_EVENT).coalesce(1).write.mode("append").parquet(f"{work}/rows")
        if i in stops or i == len(deliveries):
            start_order_attribution(spark, f"{work}/rows", f"{work}/history", f"{work}/orders", f"{work}/state",
                                    files_per_trigger=1, merge_every=3).awaitTermination()
            found.append(credited_orders(spark, f"{work}/orders"))
    return found


def test_a_late_touch_corrects_credit_already_written(spark):
    # Invented rows: history has a touch within 30 days and one before; a touch between arrives after the order.
    history = [_row(-31, "page_view", "too old"), _row(-20, "page_view", "history"), _row(-5, "purchase", "old order")]
    order = _row(0, "purchase", "order", value=7)
    first, later = _credited(spark, history, [[order], [_row(-1, "page_view", "late"), order, _row(-25, "scroll", "no touch")]],
                             stops=[1])
    before, after = first.collect(), later.collect()
    assert [(r.order_value, r.first_click_source, r.last_click_source) for r in before] == [(7, "history", "old order")]
    assert [(r.order_value, r.first_click_source, r.last_click_source) for r in after] == [(7, "history", "late")]


def test_any_order_of_arrival_gives_the_batch_mart(spark):
    # Invented rows: few users and times, so that ties, repeated rows and several orders at one time occur.
    draw = random.Random(5)
    rows = [_row(draw.randrange(0, 160) / 2, draw.choice(["page_view", "purchase", "scroll"]), draw.choice(["a", "b", None]),
                 draw.choice(["u", "v", None]), draw.choice([None, 1])) for _ in range(80)]
    rows += draw.sample(rows, 10)
    draw.shuffle(rows)
    want = rows_of(order_attribution(spark.createDataFrame(rows, schemas.STAGED_EVENT)))
    found = _credited(spark, [], [rows[i::5] for i in range(5)], stops=[2])[-1]
    assert rows_of(found) == want
