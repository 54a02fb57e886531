"""Tests for the current orders materialized view. Malformed payloads are synthetic."""

import json
from datetime import timedelta

import pytest

from millrace.jobs.current_orders import CurrentOrders
from millrace.streaming.runs import await_queries
from millrace.streaming.topics import FolderTopic
from tests.support import BASE_TIME, assert_rows, delete_last_commit


def order(item: str | None, price: object = None) -> str:
    return json.dumps({"item": item, "price": price})


@pytest.fixture
def catch_up(spark, inbox, run, tmp_path):
    """Return a function that processes pending messages and reads the updated view."""
    view = CurrentOrders(spark, str(tmp_path / "view"))

    def refresh_view():
        await_queries(
            [view.maintain(FolderTopic(inbox.path, "orders").stream(spark, run), run)]
        )
        return view.read()

    return refresh_view


def test_order_updates_and_deletes_retract_previous_values(inbox, run, catch_up):
    inbox.deliver(order("pen", 2), order("pen", 2), "{cut", key="a")
    inbox.deliver(order("pen", "free"), key="b")
    inbox.deliver(order("ink", 300), key="c")
    inbox.deliver(order("ink", 1))
    initial_df = catch_up()
    inbox.deliver(order(None, 0), key="a")
    inbox.deliver(None, key="c")
    expected_totals = [("pen", 1, None), (None, 1, 0.0)]
    assert_rows(catch_up(), expected_totals)
    assert_rows(initial_df, [("pen", 2, 2.0), ("ink", 1, 300.0)])

    delete_last_commit(run.checkpoint)
    inbox.deliver(order("ink", 7), key="c", at=BASE_TIME - timedelta(days=1))
    assert_rows(catch_up(), expected_totals)


def test_extreme_prices_are_retracted_without_precision_loss(inbox, catch_up):
    for key, price in {"a": "0.01", "b": "1e300", "c": "1e999", "d": "5e-324"}.items():
        inbox.deliver(f'{{"item": "pen", "price": {price}}}', key=key)
    assert_rows(catch_up(), [("pen", 4, float("inf"))])
    for key in "bcd":
        inbox.deliver(None, key=key)
    assert_rows(catch_up(), [("pen", 1, 0.01)])
