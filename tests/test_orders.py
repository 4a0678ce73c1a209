"""Tests for the declarative loader on the orders model, whose documents supply their own IDs."""

import json
from dataclasses import replace

from docloom.orders.jobs import import_orders, order_summary
from docloom.orders.model import ORDERS, PRIORITY
from docloom.plans.loader import import_collections
from docloom.plans.models import Lookup
from docloom.sources.literals import literal_rows
from tests.support import rows


def create_payload_df(spark, *orders):
    documents = [
        {
            "o_orderkey": order_key,
            "o_orderpriority": priority,
            "lines": [
                {"l_partkey": part_key, "l_returnflag": "R"} for part_key in part_keys
            ],
        }
        for order_key, priority, part_keys in orders
    ]
    return literal_rows(
        spark, [(json.dumps(doc),) for doc in documents], "payload string"
    )


def test_import_keeps_duplicates_within_batch_and_skips_existing_lines(
    spark, warehouse
):
    first_batch = [
        (1, "high", [7, 7, None]),
        (2, None, []),
        (None, "lost", [9]),
        (3, "HIGH", [7]),
    ]
    import_orders(create_payload_df(spark, *first_batch), warehouse)
    inserted = import_orders(
        create_payload_df(spark, *first_batch[::-1], (1, "high", [None, 8])),
        warehouse,
        1,
    )
    assert {name: df.count() for name, df in inserted.items()} == {
        "order_priority": 0,
        "order_header": 0,
        "order_line": 1,
    }
    assert sorted(rows(order_summary(warehouse)).elements()) == [
        (1, "high", 4, 2, 4),
        (2, None, 0, 0, 0),
        (3, "HIGH", 1, 1, 1),
    ]


def test_loads_and_lookups_can_ignore_case(spark, warehouse):
    priority_load, order_load, _ = ORDERS.loads
    lookup = Lookup(PRIORITY, "o_orderpriority", ignore_case=True)
    loads = replace(priority_load, ignore_case=True), replace(
        order_load, lookups=(lookup,)
    )
    for priorities in ({1: "High", 2: "high "}, {3: "HIGH", 4: "low"}):
        batch_df = create_payload_df(
            spark, *((key, priority, []) for key, priority in priorities.items())
        )
        batch_df = batch_df.selectExpr("0L AS collection_id", "payload")
        import_collections(replace(ORDERS, loads=loads), batch_df, warehouse)
    assert rows(order_summary(warehouse), "o_orderpriority") == {
        ("High",): 3,
        ("low",): 1,
    }
