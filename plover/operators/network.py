"""Iterative graph operators: link scores, communities, connected parts, distances and the roots of a forest.

Each step is a join and an aggregation, so that hubs are combined inside every task, and
its result is stored in the shared folder. No step holds a whole neighbourhood in a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plover.operators.ranking import greatest_per_key
from plover.operators.stored import stored

# Link scores take so many steps between two stored tables.
STEPS = 5
# Distances are measured to up to 64 nodes for each of these columns of bits.
WORDS = 64
# Turns to move on each level of a community search, half of the nodes at a time.
TURNS = 4


def link_scores(nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """(node, score): how much each node is linked to, links of high scorers weighing more.

    ``nodes`` has one row per ``node``, ``links`` the distinct links ``source`` to
    ``target`` between them. Scores average 1 and solve score = 1 - damping + damping *
    (S + D / N), where S sums score / number of links over the sources that link to the
    node, D is the total score of nodes without links and N the number of nodes.

    All nodes get the same part (1 - damping + damping * D / N), so scores are proportional
    to the solution of y = 1 + damping * S(y), which needs no D. That is iterated until no y
    changes by more than ``tolerance`` of itself over STEPS steps.
    """
    out = links.groupBy("source").agg((damping / F.count(F.lit(1))).alias("share"))
    weighted = stored(links.join(out, "source"))
    base = stored(nodes.select("node", F.lit(1.0).alias("part")))
    scores = stored(base.select("node", F.lit(1 / (1 - damping)).alias("score")))
    while True:
        new = scores
        for _ in range(STEPS):
            given = weighted.join(new.withColumnRenamed("node", "source"), "source")
            given = given.select(F.col("target").alias("node"), (F.col("score") * F.col("share")).alias("part"))
            new = given.unionByName(base).groupBy("node").agg(F.sum("part").alias("score"))
        new = stored(new)
        change = new.join(scores.withColumnRenamed("score", "before"), "node")
        change = change.agg(F.max(F.abs(F.col("score") - F.col("before")) / F.col("score"))).first()[0]
        scores = new
        if change is None or change <= tolerance:
            break
    mean = scores.agg(F.avg("score")).first()[0] or 1.0
    return scores.select("node", (F.col("score") / mean).alias("score"))


def communities(edges: DataFrame) -> DataFrame:
    """(node, community) for the nodes of an undirected graph, found by raising modularity.

    ``edges`` holds each edge once (user_a, user_b). Every node starts alone. In each round
    a random half of the nodes move to the neighbouring community that raises modularity
    most; the other half stays, so that two nodes don't just swap places. After TURNS rounds the
    communities become the nodes of a smaller graph, until none joins another.
    """
    edges = stored(edges.select(F.col("user_a").alias("a"), F.col("user_b").alias("b"), F.lit(1.0).alias("weight")))
    links = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight"))
    total = float(links.count())
    found = None
    level = 0
    while True:
        nodes = links.groupBy(F.col("a").alias("node")).agg(F.sum("weight").alias("degree"))
        state = stored(nodes.select("node", "degree", F.col("node").alias("community"), F.lit(False).alias("moved")))
        moved = False
        for turn in range(TURNS):
            state = stored(move_nodes(links, state, total, seed=TURNS * level + turn))
            moved = not state.where("moved").isEmpty() or moved
        step = state.select("node", "community")
        found = step if found is None else found.join(step.toDF("community", "upper"), "community").select("node", F.col("upper").alias("community"))
        found = stored(found)
        if not moved:
            return found
        upper = links.join(step.toDF("a", "upper_a"), "a").join(step.toDF("b", "upper_b"), "b")
        links = stored(upper.groupBy(F.col("upper_a").alias("a"), F.col("upper_b").alias("b")).agg(F.sum("weight").alias("weight")))
        level += 1


def move_nodes(links: DataFrame, state: DataFrame, total: float, seed: int) -> DataFrame:
    """Let a random half of the nodes move to the community that raises modularity most."""
    turn = F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(2)) == 0
    sizes = state.groupBy("community").agg(F.sum("degree").alias("size"))
    of_end = state.select(F.col("node").alias("b"), "community")
    near = links.where("a <> b").withColumnRenamed("a", "node").where(turn).join(of_end, "b").select("node", "community", "weight")
    # Staying is a choice too, also for a node without links inside its community.
    near = near.unionByName(state.where(turn).select("node", "community", F.lit(0.0).alias("weight")))
    near = near.groupBy("node", "community").agg(F.sum("weight").alias("weight"))
    near = near.join(state.select("node", "degree", F.col("community").alias("own")), "node").join(sizes, "community")
    others = F.col("size") - F.when(F.col("own") == F.col("community"), F.col("degree")).otherwise(0.0)
    gain = F.round(F.col("weight") - F.col("degree") * others / total, 9)
    choice = near.select("node", gain.alias("gain"), (F.col("own") == F.col("community")).alias("stays"), F.col("community").alias("chosen"))
    best = greatest_per_key(choice, ["node"], ["gain", "stays", "chosen"]).select("node", "chosen")
    new = F.coalesce("chosen", "community")
    return state.join(best, "node", "left").select("node", "degree", new.alias("community"), (new != F.col("community")).alias("moved"))


def both_directions(edges: DataFrame) -> DataFrame:
    """(a, b) for each edge (user_a, user_b) and for its reverse."""
    return edges.select(F.col("user_a").alias("a"), F.col("user_b").alias("b")).unionByName(
        edges.select(F.col("user_b").alias("a"), F.col("user_a").alias("b")))


def connected_parts(edges: DataFrame) -> DataFrame:
    """(node, part) for the nodes of an undirected graph; nodes share a part if a path joins them.

    ``edges`` holds each edge once (user_a, user_b). Each round numbers the nodes at random
    and merges every node into the lowest one among itself and its neighbours. At most about half of
    them remain, also on long chains, until no edge is left.
    """
    links = stored(both_directions(edges))
    found = stored(links.select(F.col("a").alias("node")).distinct().withColumn("part", F.col("node")))
    turn = 0
    while not links.isEmpty():
        drawn = lambda node: F.struct(F.xxhash64(node, F.lit(turn)).alias("number"), F.col(node).alias("node"))
        lowest = links.groupBy("a").agg(F.min(drawn("b")).alias("lowest"))
        step = stored(lowest.select("a", F.least(F.col("lowest"), drawn("a")).getField("node").alias("into")))
        found = found.join(step.toDF("part", "into"), "part", "left").select("node", F.coalesce("into", "part").alias("part"))
        found = stored(found)
        merged = links.join(step.toDF("a", "into_a"), "a").join(step.toDF("b", "into_b"), "b").where("into_a <> into_b")
        links = stored(merged.select(F.col("into_a").alias("a"), F.col("into_b").alias("b")).distinct())
        turn += 1
    return found


def mean_distances(edges: DataFrame, words: int = WORDS) -> DataFrame:
    """(node, n_reachable, mean_steps) for the nodes of an undirected graph.

    ``n_reachable`` counts the other nodes of the node's part, ``mean_steps`` is the mean
    number of edges on the shortest paths to them. In parts of up to 64 * ``words`` nodes
    all of them are targets, and the mean is exact. In a larger part the targets are drawn at
    random: one of the nodes in each of 64 * ``words`` slots. The mean then has a relative standard
    error of about 1 / sqrt(64 * words) of the distances' spread, under 1 % also on a chain.

    Each node keeps one bit per target that it has reached. In each step the nodes with
    new bits send theirs to their neighbours, where they are combined inside every task.
    """
    slots = 64 * words
    parts = connected_parts(edges)
    parts = stored(parts.join(parts.groupBy("part").agg(F.count(F.lit(1)).alias("size")), "part"))
    links = stored(both_directions(edges))

    small = parts.where(F.col("size") <= slots)
    small = small.select("part", "node", (F.row_number().over(Window.partitionBy("part").orderBy("node")) - 1).alias("slot"))
    large = parts.where(F.col("size") > slots).select(
        "part", F.pmod(F.xxhash64("node"), F.lit(slots)).cast("int").alias("slot"), F.xxhash64("node", F.lit(1)).alias("number"), "node")
    large = large.groupBy("part", "slot").agg(F.min(F.struct("number", "node")).getField("node").alias("node"))
    targets = stored(small.unionByName(large))

    bits = [f"w{i}" for i in range(words)]
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("slot") % 64)
    own = {w: F.when(F.floor(F.col("slot") / 64) == i, bit).otherwise(F.lit(0).cast("bigint")) for i, w in enumerate(bits)}
    state = parts.select("node").join(targets.select("node", "slot"), "node", "left").withColumns(own)
    state = stored(state.select("node", *bits, F.col("slot").isNotNull().alias("new"), F.lit(0).cast("bigint").alias("total")))
    reached = lambda: sum((F.bit_count(w) for w in bits), F.lit(0))
    steps = 0
    while not state.where("new").isEmpty():
        steps += 1
        sent = links.join(state.where("new").select(F.col("node").alias("a"), *bits), "a")
        sent = sent.groupBy(F.col("b").alias("node")).agg(*[F.bit_or(w).alias(f"got_{w}") for w in bits])
        state = state.withColumn("before", reached()).join(sent, "node", "left")
        state = state.withColumns({w: F.col(w).bitwiseOR(F.coalesce(f"got_{w}", F.lit(0))) for w in bits})
        gained = reached() - F.col("before")
        state = stored(state.select("node", *bits, (gained > 0).alias("new"), (F.col("total") + steps * gained).alias("total")))

    counted = targets.groupBy("part").agg(F.count(F.lit(1)).alias("n_targets"))
    sums = state.select("node", "total").join(parts, "node").join(counted, "part").join(
        targets.select("node", F.lit(1).alias("itself")), "node", "left")
    others = F.col("n_targets") - F.coalesce("itself", F.lit(0))
    return sums.select("node", (F.col("size") - 1).alias("n_reachable"), (F.col("total") / others).alias("mean_steps"))


def forest_roots(parents: DataFrame) -> DataFrame:
    """(id, root, steps) of every node below a root; nodes whose way up runs into a loop are left out.

    ``parents`` has one row (id, parent) per node that has a parent; any other parent is a
    root. Each round every pointer jumps to where its target points, so a chain of n nodes
    takes log2(n) rounds. A pointer still moving after more steps than there are nodes is in
    a loop.
    """
    state = stored(parents.select("id", F.col("parent").alias("root"), F.lit(1).cast("long").alias("steps")))
    n_nodes, far = state.count(), 1
    while True:
        onward = state.select(F.col("id").alias("root"), F.col("root").alias("next"), F.col("steps").alias("more"))
        state = state.join(onward, "root", "left").select(
            "id", F.coalesce("next", "root").alias("root"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"), F.col("next").isNotNull().alias("moving")
        )
        state = stored(state)
        if far > n_nodes or state.where("moving").isEmpty():
            return state.where("not moving").drop("moving")
        state, far = state.drop("moving"), 2 * far
