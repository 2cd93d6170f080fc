"""Iterative graph algorithms expressed as DataFrame joins and aggregates.

Each round is one or two shuffles; after every round, or every few for ``pagerank``, the state
is written to the session's checkpoint folder, which cuts the lineage so a lost executor
recomputes those rounds, not the whole history, and the plan does not grow with the rounds.
Convergence is tested with one small aggregate per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.workspace import checkpoint_root, saved


#: Parts that the nodes of one label are dealt into when labels are looked up.
LABEL_PARTS = 16
#: Rounds of scores that run as one query, between two writes of the state.
ROUNDS_PER_WRITE = 8
#: About as many edges of one node are kept in one row.
EDGES_PER_LIST = 10_000


def _ckpt(spark: SparkSession, df: DataFrame) -> DataFrame:
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """Smallest node id of each node's connected component: (id, component).

    ``edges`` (src, dst) are taken as undirected. Each round moves every node to the
    smallest label among itself and its neighbours, then shortcuts each label to its own
    label's label, which halves chain lengths and keeps the number of rounds near the
    logarithm of the component diameter. Tables with a row per node or edge are merged, never
    broadcast, and a round's shuffle files go when it ends.
    """
    und = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    und = saved(und.where(F.col("src") != F.col("dst")).distinct(), "edges")
    labels = saved(nodes.select(F.col("id"), F.col("id").alias("label")).distinct(), "labels")
    for _ in range(max_rounds):
        from_nbrs = und.join(labels.withColumnRenamed("id", "src").hint("merge"), "src").select(F.col("dst").alias("id"), "label")
        own = labels.withColumn("old", F.col("label"))
        hop = own.unionByName(from_nbrs, allowMissingColumns=True).groupBy("id").agg(F.min("label").alias("label"), F.max("old").alias("old"))
        # Nearly all nodes of a giant component have one label. So the join is on a table of the
        # labels in use that have moved on, repeated for each of a few parts of the nodes.
        moved = hop.where("id != label").select(F.col("id").alias("label"), F.col("label").alias("l2"))
        moved = moved.join(hop.select("label").distinct().hint("merge"), "label", "left_semi")
        moved = moved.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(LABEL_PARTS - 1))))
        parted = hop.withColumn("part", F.pmod(F.hash("id"), F.lit(LABEL_PARTS)))
        jump = parted.join(moved.hint("merge"), ["label", "part"], "left").select("id", F.least("label", "l2").alias("label"), "old")
        new = saved(jump, "labels")
        labels = new.select("id", "label")
        if new.where("label != old").isEmpty():
            break
    else:
        raise RuntimeError(f"components are not complete after {max_rounds} rounds")
    return labels.withColumnRenamed("label", "component")


def pagerank(
    spark: SparkSession,
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_rounds: int = 300,
) -> DataFrame:
    """PageRank fixed point over weighted edges (src, dst, w): (id, score), scores sum to 1.

    Mass of nodes without out-edges is spread evenly over all nodes. Every node gets the same
    share of it, so it only scales the scores: the rounds leave it out, and the sum is brought
    to 1 at the end. Each round passes on only what the last one added, until that falls below
    ``tol`` of the sum.

    The edges of a node are kept in lists of bounded size, so a round joins nodes, not edges, and
    its one shuffle is of sums. The state is written every ``ROUNDS_PER_WRITE`` rounds.
    """
    ids = saved(nodes.select("id").distinct(), "nodes")
    edges = saved(edges.select("src", "dst", "w").where(F.col("src").isNotNull()), "edges")
    out = edges.groupBy("src").agg(F.sum("w").alias("out"), F.count(F.lit(1)).alias("n"))
    part = F.pmod(F.hash("dst"), F.ceil(F.col("n") / EDGES_PER_LIST).cast("int"))
    passed = F.coalesce(F.lit(damping) * F.col("w") / F.col("out"), F.lit(0.0))
    links = edges.join(out.hint("merge"), "src").select("src", "dst", passed.alias("p"), part.alias("part"))
    # A link without a share leads each node to itself and keeps what it has.
    known = ids.where(F.col("id").isNotNull())
    links = links.unionByName(known.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(None).cast("double").alias("p"), F.lit(0).alias("part")))
    lists = saved(links.groupBy("src", "part").agg(F.collect_list(F.struct("dst", "p")).alias("links")).drop("part"), "links")
    state = known.select("id", F.lit(1.0).alias("total"), F.lit(1.0).alias("added"))
    for _ in range(0, max_rounds, ROUNDS_PER_WRITE):
        for _ in range(ROUNDS_PER_WRITE):
            sent = lists.hint("merge").join(state.withColumnRenamed("id", "src"), "src").select("total", "added", F.inline("links"))
            own = F.col("p").isNull()
            sent = sent.where(own | (F.col("added") != 0)).select(
                F.col("dst").alias("id"),
                F.when(own, F.col("total")).alias("total"),
                F.when(own, F.col("added")).alias("before"),
                F.when(own, 0.0).otherwise(F.col("added") * F.col("p")).alias("added"),
            )
            sums = sent.groupBy("id").agg(*(F.sum(c).alias(c) for c in ("total", "before", "added")))
            state = sums.where(F.col("total").isNotNull()).select("id", (F.col("total") + F.col("added")).alias("total"), "before", "added")
        state = saved(state, "scores")
        # What is still to come shrinks by much the same share each round, so most of it can be
        # added at once. The share is the one that leaves the least to add (least squares).
        shrunk = F.col("before") - F.col("added")
        fit = state.agg(F.sum(shrunk * F.col("added")).alias("both"), F.sum(shrunk * shrunk).alias("square")).first()
        ahead = F.lit(fit["both"] / fit["square"] if fit["square"] else 0.0)
        state = state.select("id", (F.col("total") + ahead * F.col("added")).alias("total"), (F.col("added") - ahead * shrunk).alias("added"))
        last = state.agg(F.sum(F.abs("added")).alias("added"), F.sum("total").alias("total")).first()
        if (last["added"] or 0.0) <= tol * (last["total"] or 0.0):
            break
    else:
        raise RuntimeError(f"scores still change by more than {tol} after {max_rounds} rounds")
    # Nothing leads to or from a node without an id.
    scores = state.select("id", "total").unionByName(ids.where(F.col("id").isNull()).select("id", F.lit(1.0).alias("total")))
    whole = scores.agg(F.sum("total")).first()[0] or 1.0
    return scores.select("id", (F.col("total") / whole).alias("score"))


def follow_to_root(spark: SparkSession, links: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Follow ``next`` pointers (id, next) to the node where they stop, by pointer doubling.

    A null ``next`` ends a walk at that node. Returns (id, root, depth); nodes whose walk
    never ends (it enters a loop) get null root and depth. Each round doubles the distance
    covered, so a chain of length L needs about log2(L) rounds; when a round resolves no new
    node, only looping walks remain.
    """
    state = _ckpt(
        spark,
        links.select(
            "id",
            F.coalesce("next", "id").alias("ptr"),
            F.when(F.col("next").isNull(), 0).otherwise(1).alias("dist"),
            F.col("next").isNull().alias("done"),
        ),
    )
    pending = state.where(~F.col("done")).count()
    for _ in range(max_rounds):
        if pending == 0:
            break
        t = state.select(F.col("id").alias("ptr"), F.col("ptr").alias("p2"), F.col("dist").alias("d2"), F.col("done").alias("done2"))
        # Finished walks pass through; only pending ones jump.
        jumped = state.where(~F.col("done")).join(t, "ptr", "left").select(
            "id", F.col("p2").alias("ptr"), (F.col("dist") + F.col("d2")).alias("dist"), F.col("done2").alias("done")
        )
        state = _ckpt(spark, state.where(F.col("done")).unionByName(jumped))
        now = state.where(~F.col("done")).count()
        if now == pending:
            break
        pending = now
    else:
        raise RuntimeError(f"walks are not complete after {max_rounds} rounds")
    return state.select(
        "id",
        F.when(F.col("done"), F.col("ptr")).alias("root"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
    )
