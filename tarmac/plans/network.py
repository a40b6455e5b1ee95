"""Airport network analyses: reachability, connected networks and hub rank.

Each is an iterative DataFrame algorithm over the airport graph. Iterations
stop when nothing changes; lineage is cut with ``checkpoint()`` into the
session's checkpoint folder so long runs do not grow their plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import checkpoint_root

CANCELLED = "Cancelled"


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def flight_edges(flights: DataFrame, skip_cancelled: bool = True) -> DataFrame:
    """Distinct directed edges ``(src, dst)`` between airports that flights connect."""
    df = flights.where(~F.col("status").eqNullSafe(CANCELLED)) if skip_cancelled else flights
    return df.select(F.col("departure_airport").alias("src"), F.col("arrival_airport").alias("dst")).distinct()


def route_reachability(flights: DataFrame) -> DataFrame:
    """Every ordered pair of distinct airports connected by a path, with the fewest legs.

    Breadth-first: each round extends the newest frontier by one edge and
    keeps only pairs not reached before.
    """
    edges = _cut(flight_edges(flights).where(F.col("src").isNotNull() & F.col("dst").isNotNull()))
    reached = _cut(edges.select(F.col("src").alias("origin"), F.col("dst").alias("destination"), F.lit(1).alias("min_legs")))
    frontier = reached
    legs = 1
    while True:
        legs += 1
        step = (
            frontier.join(edges, frontier["destination"] == edges["src"])
            .select("origin", F.col("dst").alias("destination"))
            .distinct()
            .join(reached.select("origin", "destination"), ["origin", "destination"], "left_anti")
            .withColumn("min_legs", F.lit(legs))
        )
        frontier = _cut(step)
        if frontier.limit(1).count() == 0:
            break
        reached = _cut(reached.unionByName(frontier))
    return reached.where(F.col("origin") != F.col("destination")).select(
        "origin", "destination", F.col("min_legs").cast("int").alias("min_legs")
    )


def airport_components(flights: DataFrame) -> DataFrame:
    """Each airport's network (undirected): the smallest code in it and its size.

    Label propagation: every node repeatedly takes the smallest label among
    itself and its neighbours until no label changes.
    """
    pairs = flights.select(F.col("departure_airport").alias("a"), F.col("arrival_airport").alias("b"))
    pairs = pairs.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    edges = _cut(pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    nodes = flights.select(F.col("departure_airport").alias("node")).unionByName(
        flights.select(F.col("arrival_airport").alias("node"))
    ).where(F.col("node").isNotNull()).distinct()
    labels = _cut(nodes.select("node", F.col("node").alias("label")))
    while True:
        offers = edges.join(labels, edges["a"] == labels["node"]).select(F.col("b").alias("node"), F.col("label").alias("offer"))
        best = offers.groupBy("node").agg(F.min("offer").alias("offer"))
        updated = labels.join(best, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"), F.col("label").alias("_old")
        )
        updated = _cut(updated)
        if updated.where(F.col("label") != F.col("_old")).limit(1).count() == 0:
            labels = updated.drop("_old")
            break
        labels = updated.drop("_old")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("node").alias("airport_code"), F.col("label").alias("component"), "size")


def airport_hub_rank(
    flights: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 1000, rounds_per_check: int = 4
) -> DataFrame:
    """PageRank of airports over flight counts (cancelled flights excluded).

    Nodes are all airport codes in flights; edge weights are flight counts;
    the rank of nodes without out-edges is spread evenly over all nodes. The
    rank vector has one row per airport, so the dangling mass (one minus the
    rank that flows along edges) is a window sum over that small vector. Each
    round reads the previous ranks once, so the lazy plan grows linearly. Rounds
    run lazily in groups; each group is checkpointed and tested for
    convergence with one action. Ranks that still move after ``max_iter``
    rounds are an error.
    """
    nodes = flights.select(F.col("departure_airport").alias("node")).unionByName(
        flights.select(F.col("arrival_airport").alias("node"))
    ).where(F.col("node").isNotNull()).distinct()
    nodes = _cut(nodes)
    n = nodes.count()
    live = flights.where(~F.col("status").eqNullSafe(CANCELLED))
    weights = live.groupBy(F.col("departure_airport").alias("src"), F.col("arrival_airport").alias("dst")).agg(
        F.count(F.lit(1)).alias("w")
    )
    out_w = weights.groupBy("src").agg(F.sum("w").alias("out_w"))
    share = _cut(weights.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")))
    ranks = _cut(nodes.select("node", F.lit(1.0 / n).alias("rank")))
    zero = nodes.select("node", F.lit(0.0).alias("inflow"))
    everyone = Window.partitionBy()
    done = 0
    while True:
        if done >= max_iter:
            raise RuntimeError(f"hub ranks have not converged after {done} rounds")
        start = ranks
        for _ in range(rounds_per_check):
            sent = ranks.join(share, ranks["node"] == share["src"]).select(
                F.col("dst").alias("node"), (F.col("rank") * F.col("p")).alias("inflow")
            )
            joined = sent.unionByName(zero).groupBy("node").agg(F.sum("inflow").alias("inflow"))
            dangling = F.lit(1.0) - F.sum("inflow").over(everyone)
            ranks = joined.select(
                "node",
                (F.lit((1.0 - damping) / n) + F.lit(damping) * (F.col("inflow") + dangling / F.lit(n))).alias("rank"),
            )
        ranks = _cut(ranks)
        done += rounds_per_check
        delta = ranks.join(start.select("node", F.col("rank").alias("_old")), "node").agg(
            F.sum(F.abs(F.col("rank") - F.col("_old")))
        ).first()[0]
        if delta < tol:
            break
    return ranks.select(F.col("node").alias("airport_code"), "rank")
