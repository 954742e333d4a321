"""What changes in a period's market records when its archive is delivered again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyroutes.operators.joins import broadcast_if_small
from skyroutes.schemas import MARKET_NAMES
from skyroutes.session import materialize


def compare_deliveries(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Records that differ between each delivery and the one before it of the same period.

    ``deliveries`` has (drop_id, Year, Quarter, fetched_at), ``lines`` the typed
    lines of their members.  A delivery's records are its last good line of each
    market id; deliveries without any are passed over.  Each record is sent to
    the comparison with the delivery before and the one after, so one shuffle
    brings both sides together.  NULL equals NULL, and NaN equals NaN.

    Returns drop_id, previous_drop_id, MktID, change (``added``, ``dropped`` or
    ``changed``) and changed_columns in table order.
    """
    good = lines.where(~F.col("bad_value") & F.col("MktID").isNotNull())
    row = F.struct(*MARKET_NAMES)
    records = materialize(
        good.groupBy("drop_id", "MktID").agg(F.max_by(row, F.struct("member_name", "line_no")).alias("record")), "delivery-records"
    )
    order = Window.partitionBy("Year", "Quarter").orderBy("fetched_at", "drop_id")
    held = deliveries.join(records.select("drop_id").distinct(), "drop_id", "left_semi")
    chain = held.select("drop_id", F.lag("drop_id").over(order).alias("before"), F.lead("drop_id").over(order).alias("after"))
    # One row per delivery.
    chain = broadcast_if_small(materialize(chain.where("before is not null or after is not null"), "delivery-chain"))
    as_newer = F.struct(F.col("drop_id").alias("newer"), F.col("before").alias("older"), F.lit(True).alias("is_newer"))
    as_older = F.struct(F.col("after").alias("newer"), F.col("drop_id").alias("older"), F.lit(False).alias("is_newer"))
    sides = (
        records.join(chain, "drop_id")
        .select("MktID", "record", F.explode(F.array(as_newer, as_older)).alias("pair"))
        .where("pair.newer is not null and pair.older is not null")
    )
    both = sides.groupBy(F.col("pair.newer").alias("drop_id"), F.col("pair.older").alias("previous_drop_id"), "MktID").agg(
        F.first(F.when(F.col("pair.is_newer"), F.col("record")), ignorenulls=True).alias("new"),
        F.first(F.when(~F.col("pair.is_newer"), F.col("record")), ignorenulls=True).alias("old"),
    )
    differing = F.array_compact(F.array(*[F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in MARKET_NAMES]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "dropped").when(F.size(differing) > 0, "changed")
    found = both.select("drop_id", "previous_drop_id", "MktID", change.alias("change"), differing.alias("differing")).where("change is not null")
    columns = F.when(F.col("change") == "changed", F.col("differing")).otherwise(F.array().cast("array<string>"))
    return found.select("drop_id", "previous_drop_id", "MktID", "change", columns.alias("changed_columns"))
