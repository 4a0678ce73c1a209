"""Jobs that import order documents and report on the stored orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit

from docloom.operators.joins import salted_join
from docloom.orders.model import LINE, ORDER, ORDERS, PRIORITY
from docloom.plans.loader import import_collections
from docloom.sources.warehouse import Warehouse


def import_orders(
    payloads: DataFrame, warehouse: Warehouse, batch_id: int = 0
) -> dict[str, DataFrame]:
    """Import rows whose `payload` is an order or an array of orders, as a single batch."""
    batch = payloads.select(
        lit(batch_id).cast("bigint").alias("collection_id"), "payload"
    )
    return import_collections(ORDERS, batch, warehouse)


def order_summary(warehouse: Warehouse) -> DataFrame:
    """Return each stored order with its priority and its line, distinct part and return counts."""
    counts = {
        "line_count": F.count("*"),
        "part_count": count_distinct("l_partkey"),
        "returned_count": count_if(col("l_returnflag") == "R"),
    }
    lines = warehouse.read(LINE).groupBy("o_orderkey")
    lines = lines.agg(*(count.alias(name) for name, count in counts.items()))
    orders = salted_join(
        warehouse.read(ORDER), warehouse.read(PRIORITY), ["priority_id"], "left"
    )
    summary = orders.select("o_orderkey", "o_orderpriority").join(
        lines, "o_orderkey", "left"
    )
    return summary.fillna(0, list(counts))
