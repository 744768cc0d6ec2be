"""Mixing overlapping sources to target weights.

Documents are aggregated by membership pattern, the set of sources they belong to.  Word
capacity then flows from patterns to source quotas at the least cost, where each further
copy of a document costs more than the one before.  Last, documents are drawn in a seeded
order until each pattern has given what the flow takes from it.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Callable
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.stored import stored
from reelstats.plans.modeling import dense_index

PATTERNS_AT_ONCE = 50_000  # about as many are routed in one task
WORTHWHILE = 0.001  # of all words wanted: patterns are dealt anew while that adds as many
BUCKET_BITS = 16  # documents are counted by so many leading bits of their seeded order


def source_targets(sources: DataFrame, weights: list[float], share: float, repeats: int) -> DataFrame:
    """``sources`` (source, size) with the ``target`` of each: all of them, ``share`` of all sizes.

    Sources in code point order, null last, take ``weights`` in turn.  No target exceeds
    ``repeats`` times its source's size; what is above is divided among the others.
    """
    places = dense_index(sources, "source", "place").withColumnRenamed("source", "named")
    turn = F.coalesce("place", F.lit(sources.where("source is not null").count())) % len(weights)
    weighed = stored(
        sources.join(places, F.col("source") == F.col("named"), "left").select(
            "source",
            "size",
            (F.col("size") * repeats).alias("most"),
            F.element_at(F.array(*map(F.lit, weights)), turn.cast("int") + 1).alias("weight"),
        ),
        "source-weights",
    )
    # Words for each unit of weight; it rises as more sources turn out to be full.
    level, before = 0.0, None
    while level != before:
        full = F.col("most") <= F.lit(level) * F.col("weight")
        total, given, weight = weighed.agg(
            F.sum("size"),
            F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0)),
            F.sum(F.when(~full, F.col("weight"))),
        ).first()
        before = level
        if weight:
            level = max(level, (min(share, repeats) * total - given) / weight)
    target = F.least(F.col("most").cast("double"), F.lit(level) * F.col("weight"))
    return weighed.select("source", "size", target.alias("target"))


def route(
    capacity: dict[str, int],
    members: dict[str, list[str]],
    targets: dict[str, float],
    repeats: int,
    before: dict[str, int] | None = None,
) -> dict[tuple[str, str], int]:
    """Words each pattern gives each source, by a minimum-cost flow from patterns to quotas.

    What a pattern gave ``before`` counts as its first copies, and is not routed again.

    The cost of a copy depends on its number alone, so opening the first copies of all
    patterns, then the second ones, and filling each time to the maximum is cheapest.
    """
    room = {s: round(t) for s, t in targets.items()}
    given: dict[str, int] = dict(before or dict.fromkeys(capacity, 0))
    flow: dict[tuple, int] = defaultdict(int)
    served = defaultdict(set)
    for copy in range(1, repeats + 1):
        for start in capacity:
            while (spare := copy * capacity[start] - given[start]) > 0:
                # The shortest way to a source with room, over other patterns' flows if need be.
                came: dict[tuple, tuple] = {("pattern", start): ()}
                queue, end = deque(came), None
                while queue and end is None:
                    kind, name = node = queue.popleft()
                    if kind == "source" and room[name] > 0:
                        end = node
                        break
                    steps = (
                        [("source", s) for s in members[name]]
                        if kind == "pattern"
                        else [("pattern", p) for p in served[name] if flow[p, name] > 0]
                    )
                    for step in steps:
                        if step not in came:
                            came[step] = node
                            queue.append(step)
                if end is None:
                    break
                way = [end]
                while came[way[-1]]:
                    way.append(came[way[-1]])
                way.reverse()
                hops = list(zip(way, way[1:]))
                back = [flow[b[1], a[1]] for a, b in hops if a[0] == "source"]
                amount = min(spare, room[end[1]], *back)
                for a, b in hops:
                    if a[0] == "pattern":
                        flow[a[1], b[1]] += amount
                        served[b[1]].add(a[1])
                    else:
                        flow[b[1], a[1]] -= amount
                room[end[1]] -= amount
                given[start] += amount
    return {link: amount for link, amount in flow.items() if amount}


def router(repeats: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The function that routes the patterns dealt to one task into its part of each quota."""

    def route_dealt(links: pd.DataFrame) -> pd.DataFrame:
        members, here, quota, capacity, before = defaultdict(list), defaultdict(int), {}, {}, {}
        for link in links.sort_values(["pattern", "source"]).itertuples():
            members[link.pattern].append(link.source)
            here[link.source] += link.spare
            quota[link.source] = (link.room, link.spare_of_all)
            capacity[link.pattern], before[link.pattern] = link.words, link.given
        # A source's room is divided by what its patterns here and elsewhere can still give.
        rooms = {s: room * here[s] // max(of_all, 1) for s, (room, of_all) in quota.items()}
        flow = route(capacity, members, rooms, repeats, before)
        return pd.DataFrame([(*link, n) for link, n in flow.items()], columns=["pattern", "source", "amount"])

    return route_dealt


def routed(links: DataFrame, repeats: int) -> DataFrame:
    """``pattern, given``: words that each pattern gives, whatever the number of patterns.

    ``links`` has a row for each pattern and source of it: pattern, words, source (a text) and
    room, the source's quota.  Patterns are dealt to tasks, each with its part of every quota.
    What is left of the quotas then goes to patterns dealt anew, while that adds enough.
    """
    tasks = links.select("pattern").distinct().count() // PATTERNS_AT_ONCE + 1
    wanted = links.select("source", "room").distinct().agg(F.sum("room")).first()[0] or 0
    past = links.sparkSession.createDataFrame([], "pattern string, source string, amount long")
    added = wanted
    turn = 0
    while added > WORTHWHILE * wanted and (turn == 0 or tasks > 1):
        given = past.groupBy("pattern").agg(F.sum("amount").alias("given"))
        taken = past.groupBy("source").agg(F.sum("amount").alias("taken"))
        now = (
            links.join(given, "pattern", "left")
            .join(taken, "source", "left")
            .na.fill(0, ["given", "taken"])
            .withColumns({"room": F.expr("room - taken"), "spare": F.expr(f"{repeats} * words - given")})
        )
        of_all = now.groupBy("source").agg(F.sum("spare").alias("spare_of_all"))
        task = F.pmod(F.xxhash64(F.lit(turn), "pattern"), F.lit(tasks))
        flow = stored(
            now.join(of_all, "source")
            .groupBy(task.alias("task"))
            .applyInPandas(router(repeats), "pattern string, source string, amount long"),
            "mix-flow",
        )
        added = flow.agg(F.sum("amount")).first()[0] or 0
        past = past.unionByName(flow)
        turn += 1
    return past.groupBy("pattern").agg(F.sum("amount").alias("given"))


def draw(sized: DataFrame, gaps: DataFrame) -> DataFrame:
    """``gaps`` with the words ``given`` by documents in order, ``until`` one would overfill.

    ``gaps`` are (pattern, after, gap): only documents placed after ``after`` and no larger than
    ``gap`` are drawn.  ``until`` is null if all of them fit; patterns without any are left out.
    """
    # Whole buckets are counted; only the one that overfills is looked at document by document.
    fitting = (
        sized.join(gaps, "pattern")
        .where("size between 1 and gap and (after is null or place > after)")
        .withColumn("bucket", F.shiftright("place", 64 - BUCKET_BITS))
    )
    in_order = Window.partitionBy("pattern").orderBy("bucket")
    last = stored(
        fitting.groupBy("pattern", "after", "gap", "bucket")
        .agg(F.sum("size").alias("words"))
        .withColumn("so_far", F.sum("words").over(in_order))
        .groupBy("pattern", "after", "gap")
        .agg(
            F.expr("min(bucket) filter (where so_far > gap)").alias("bucket"),
            F.expr("coalesce(max(so_far) filter (where so_far <= gap), 0)").alias("before"),
        ),
        "mix-buckets",
    )
    so_far = F.sum("size").over(Window.partitionBy("pattern").orderBy("place", "id"))
    edge = (
        fitting.select("pattern", "bucket", "place", "id", "size")
        .join(last.select("pattern", "bucket", "before", "gap"), ["pattern", "bucket"])
        .withColumn("so_far", F.col("before") + so_far)
        .groupBy("pattern")
        .agg(
            F.expr("min(place) filter (where so_far > gap)").alias("until"),
            F.expr("max(so_far) filter (where so_far <= gap)").alias("within"),
        )
    )
    return last.join(edge, "pattern", "left").select(
        "pattern", "after", "gap", "until", F.coalesce("within", "before").alias("given")
    )


def mix(
    docs: DataFrame,
    weights: list[float],
    share: float,
    repeats: int = 2,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    sources: str = "array(source)",
) -> DataFrame:
    """How many words the mix takes of each document.

    ``sources`` is an SQL expression for the array of sources a document belongs to; null
    is a source like any other.  Returns one row per input row: ``id_col``, ``pattern`` (its
    sources as JSON), ``size`` in words (null texts: 0), ``source_size`` and ``target`` (of
    all its sources together) and ``taken``, 0 to ``repeats`` times its size, whole copies
    only.  The order in which documents are drawn depends on id and seed alone, so reruns
    agree; rows that repeat an id are taken together.
    """
    of_document = F.array_sort(F.array_distinct(F.expr(sources)))
    sized = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.to_json(of_document), F.lit("[]")).alias("pattern"),
        F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
        .cast("long")
        .alias("size"),
        F.xxhash64(F.lit(seed), id_col).alias("place"),
    ).checkpoint()
    patterns = stored(sized.groupBy("pattern").agg(F.sum("size").alias("words")), "mix-patterns")
    members = patterns.select(
        "pattern", "words", F.explode(F.from_json("pattern", "array<string>")).alias("source")
    )
    sizes = stored(members.groupBy("source").agg(F.sum("words").alias("size")), "mix-sources")
    as_text = F.to_json(F.array("source"))  # so that null is a text of its own
    targets = source_targets(sizes, weights, share, repeats).withColumn("source", as_text)
    links = stored(
        members.withColumn("source", as_text)
        .join(targets, "source")
        .withColumn("room", F.round("target").cast("long")),
        "mix-links",
    )
    totals = links.groupBy("pattern").agg(
        F.sum("size").alias("source_size"), F.sum("target").alias("target")
    )
    plan = stored(
        patterns.join(totals, "pattern", "left")
        .join(routed(links, repeats), "pattern", "left")
        .na.fill(0, ["source_size", "target", "given"])
        .select(
            "pattern",
            "source_size",
            "target",
            F.expr("if(words > 0, given div words, 0)").alias("copies"),
            F.expr("if(words > 0, given % words, 0)").alias("extra"),
        ),
        "mix-plan",
    )

    # The extra copies go to the documents first in seeded order.  One that would overfill the
    # rest is skipped, and drawing goes on among later ones that fit, until none does.
    gaps = plan.where("extra > 0").selectExpr("pattern", "cast(null as long) as after", "extra as gap")
    rounds = []
    while (drawn := stored(draw(sized, gaps), "mix-draws")).count():
        rounds.append(drawn)
        gaps = drawn.where("until is not null and given < gap").selectExpr(
            "pattern", "until as after", "gap - given as gap"
        )
    extra = reduce(DataFrame.unionByName, rounds, drawn)  # the last one is empty
    extra = extra.groupBy("pattern").agg(F.collect_list(F.struct("after", "until", "gap")).alias("draws"))
    is_drawn = """exists(draws, d -> size <= d.gap and (d.after is null or place > d.after)
                                     and (d.until is null or place < d.until))"""
    return (
        sized.join(plan, "pattern")
        .join(extra, "pattern", "left")
        .select(
            F.col("id").alias(id_col),
            "pattern",
            "size",
            "source_size",
            "target",
            F.expr(f"size * (copies + if({is_drawn}, 1, 0))").alias("taken"),
        )
    )
