"""Extract a sample of complete orders, small enough for desktop reporting."""

from pyspark.sql import DataFrame

from orderline.operators.joins import lookup_join
from orderline.operators.sampling import stratified_sample
from orderline.sources.tables import TableFolder
from orderline.warehouse.star import StarSchema


def sample_orders(
    star: StarSchema, output: TableFolder, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Return a sample of one in `downsample_factor` orders, stratified by shipping mode.

    Writes the orders to `sampled_orders` and all their lines to `sampled_lines`. Both include a
    `weight` that scales sample sums up to the full fact table. Sampling is deterministic per seed.
    """
    orders = star.orders().select("order_id", "shipping_id", "line_count")
    sample = stratified_sample(
        orders, "order_id", "shipping_id", downsample_factor, seed
    )
    sampled_orders = output.write("sampled_orders", sample)
    weights = sampled_orders.select("order_id", "weight")
    lines = lookup_join(star.fact, weights, ["order_id"], "inner")
    output.write("sampled_lines", lines.select(*star.fact.columns, "weight"))
    return sampled_orders
