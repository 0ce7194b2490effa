"""Page chains: the pages reachable from each seed by next links.

Every listing page has at most one next link, so the link graph is functional and
a chain is the set of distinct pages reachable from its start page, numbered by
distance. Chains are resolved by pointer doubling: ``jump_k(u)`` is the page
``2**k`` links after ``u`` (null when the chain ends sooner); each round moves
every reached page by ``2**k`` and then squares the jump table. A chain of ``L``
pages needs about ``log2(L)`` rounds whatever its length; cycles end because a
round that reaches no new page stops the loop. Only narrow (url, next_url) edges
take part; each round is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.session import checkpoint_dir


def resolve_chains(starts: DataFrame, pages: DataFrame) -> DataFrame:
    """(chain_id, page_no, url) for every page reached from each start.

    ``starts`` has ``chain_id`` and ``start_url``. ``pages`` has ``url`` and
    ``next_url`` for every page a chain may visit; a chain stops before a URL that
    is not among them, at a null next_url, and before a page it already visited.
    """
    spark = starts.sparkSession
    checkpoint_dir(spark)
    nodes = pages.select("url", "next_url").dropDuplicates(["url"])
    # Pages without a next page never enter a join: they would all share the null key.
    present = nodes.select(F.col("url").alias("next_url"))
    jump = (
        nodes.filter(F.col("next_url").isNotNull()).join(present, "next_url")
        .select("url", F.col("next_url").alias("to"))
        .checkpoint()
    )
    reached = (
        starts.select("chain_id", F.col("start_url").alias("url"))
        .join(nodes.select("url"), "url")
        .select("chain_id", "url", F.lit(0).alias("dist"))
        .dropDuplicates(["chain_id", "url"])
        .checkpoint()
    )
    size = reached.count()
    step = 1
    while True:
        moved = (
            reached.join(jump, "url")
            .select("chain_id", F.col("to").alias("url"), (F.col("dist") + step).alias("dist"))
        )
        grown = (
            reached.unionByName(moved)
            .groupBy("chain_id", "url").agg(F.min("dist").alias("dist"))
            .checkpoint()
        )
        grown_size = grown.count()
        reached = grown
        if grown_size == size:
            break
        size = grown_size
        nxt = jump.select(F.col("url").alias("to"), F.col("to").alias("to2"))
        jump = jump.join(nxt, "to").select("url", F.col("to2").alias("to")).checkpoint()
        step *= 2
    return reached.select("chain_id", (F.col("dist") + 1).alias("page_no"), "url")


def update_chains(starts: DataFrame, pages: DataFrame, old_pages: DataFrame, old_chains: DataFrame) -> DataFrame:
    """The chains of ``resolve_chains(starts, pages)``, made from those of an earlier state of the pages.

    Adds ``renewed``: whether the chain was resolved again. That happens only
    to chains with a changed page, an end at a page that is there now, or a new start. The old
    chains lead back from a changed page to the seeds that reach it, and on from a page
    that is newly linked, so the pages of all other chains take no part.
    """
    checkpoint_dir(starts.sparkSession)
    old = F.struct(F.lit(True).alias("there"), "next_url")
    states = old_pages.select("url", old.alias("old")).join(pages.select("url", old.alias("new")), "url", "full_outer")
    changed = states.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        "url", F.col("old").isNull().alias("added"), F.col("new.next_url").alias("target")).checkpoint()
    added = changed.filter("added").select("url")

    firsts = old_chains.filter("page_no = 1").select("chain_id", F.col("url").alias("old_start"))
    moved = starts.join(firsts, "chain_id", "left").filter(~F.col("start_url").eqNullSafe(F.col("old_start")))
    ended = old_chains.join(old_pages, "url").select("chain_id", F.col("next_url").alias("url")).join(added, "url")
    touched = old_chains.join(changed, "url").select("chain_id").union(ended.select("chain_id")).union(
        moved.select("chain_id")).distinct().checkpoint()

    targets = changed.select(F.col("target").alias("url")).union(moved.select("start_url")).distinct()
    crossed = old_chains.join(targets, "url").select("chain_id").union(touched).distinct()
    ways = old_chains.join(crossed, "chain_id").select("url").union(
        pages.join(old_chains, "url", "left_anti").select("url")).distinct()
    renewed = resolve_chains(starts.join(touched, "chain_id", "left_semi"), pages.join(ways, "url", "left_semi"))
    kept = old_chains.join(starts, "chain_id", "left_semi").join(touched, "chain_id", "left_anti")
    return kept.select("chain_id", "page_no", "url", F.lit(False).alias("renewed")).unionByName(
        renewed.withColumn("renewed", F.lit(True)))


def chain_outcomes(starts: DataFrame, chain_pages: DataFrame, pages: DataFrame,
                   stop_pages: DataFrame) -> DataFrame:
    """How each chain ended: (chain_id, n_pages, end_reason, last_url).

    ``pages`` are the pages a chain may visit (url, next_url); ``stop_pages`` are
    captured pages that end a chain without a row (urls). Reasons: ``uncaptured``
    (the chain reached a URL, the start included, with no page), ``empty_marker``
    (it reached a stop page), ``cycle`` (the last page links to a visited page),
    ``last_page`` (the last page has no next link).
    """
    stops = stop_pages.select(F.col("url").alias("_stop_url")).distinct().withColumn("_stop", F.lit(True))
    last = chain_pages.groupBy("chain_id").agg(
        F.count("*").alias("n_pages"), F.max(F.struct("page_no", "url")).alias("_last")
    ).select("chain_id", "n_pages", F.col("_last.url").alias("_last_url"))
    edges = pages.select(F.col("url").alias("_last_url"), F.col("next_url").alias("_next")).dropDuplicates(["_last_url"])
    visited = chain_pages.select("chain_id", F.col("url").alias("_next"), F.lit(True).alias("_visited"))
    base = (
        starts.select("chain_id", "start_url")
        .join(last, "chain_id", "left")
        .join(edges, "_last_url", "left")
        .join(visited, ["chain_id", "_next"], "left")
    )
    target = F.when(F.col("_last_url").isNull(), F.col("start_url")).otherwise(F.col("_next"))
    with_target = base.withColumn("_target", target)
    checked = with_target.join(stops, F.col("_target") == F.col("_stop_url"), "left")
    reason = (
        F.when(F.col("_last_url").isNotNull() & F.col("_next").isNull(), F.lit("last_page"))
        .when(F.col("_visited"), F.lit("cycle"))
        .when(F.col("_stop"), F.lit("empty_marker"))
        .otherwise(F.lit("uncaptured"))
    )
    last_url = F.when(F.col("_last_url").isNotNull() & F.col("_next").isNull(), F.col("_last_url")).otherwise(
        F.col("_target"))
    return checked.select(
        "chain_id",
        F.coalesce(F.col("n_pages"), F.lit(0)).cast("int").alias("n_pages"),
        reason.alias("end_reason"),
        last_url.alias("last_url"),
    )
