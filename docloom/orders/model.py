"""The order document model and its three target tables.

Unlike a customer, an order contains its own id, so documents may arrive in any order::

    {"o_orderkey": 7, "o_orderpriority": "2-HIGH", "lines": [{"l_partkey": 1, "l_returnflag": "R"}]}
"""

from docloom.operators.merge import KeepPolicy
from docloom.plans.models import DocumentModel, Feed, Load, Lookup
from docloom.plans.shapes import Array, Integer, Text
from docloom.plans.tables import BIGINT, STRING, Field, Table

LINES = Array("lines", "lines", (Integer("l_partkey"), Text("l_returnflag")))
ORDER_DOCUMENT = (Integer("o_orderkey", required=True), Text("o_orderpriority"), LINES)

PRIORITY = Table(
    "order_priority",
    (
        Field("priority_id", BIGINT, "Identifies the priority.", required=True),
        Field("o_orderpriority", STRING, "Its name.", required=True),
    ),
    "The priorities that orders have had.",
    key=("priority_id",),
    generated_key=True,
    unique=(("o_orderpriority",),),
)

ORDER = Table(
    "order_header",
    (
        Field("o_orderkey", BIGINT, "The document's own id.", required=True),
        Field(
            "priority_id", BIGINT, "The order's priority, if any.", parent=PRIORITY.name
        ),
    ),
    "One row per order.",
    key=("o_orderkey",),
)

LINE = Table(
    "order_line",
    (
        Field(
            "o_orderkey", BIGINT, "The line's order.", required=True, parent=ORDER.name
        ),
        Field("l_partkey", BIGINT, "The part that was ordered."),
        Field("l_returnflag", STRING, "'R' if it was returned."),
    ),
    "The lines of the orders. An order may list a part more than once.",
)

ORDERS = DocumentModel(
    name="order",
    shape=ORDER_DOCUMENT,
    document_id="o_orderkey",
    tables=(PRIORITY, ORDER, LINE),
    loads=(
        Load(
            PRIORITY,
            Feed(where="o_orderpriority IS NOT NULL"),
            match_on=("o_orderpriority",),
        ),
        Load(
            ORDER,
            Feed(),
            match_on=ORDER.key,
            lookups=(Lookup(PRIORITY, on="o_orderpriority"),),
        ),
        Load(
            LINE,
            Feed((LINES,)),
            match_on=("o_orderkey", "l_partkey"),
            keep=KeepPolicy.FIRST_BATCH,
        ),
    ),
)
