"""Spelling variants among a corpus's words, found by walking a trie in Spark joins.

The trie is a table of edges (node, letter, label, child). Runs of nodes without a
branch are one edge, so that the number of joins follows the branches and not the
letters of a word. The frontier is a table of states (word, position, node): every
state has used its one edit and goes on only where the word's next letters match.
States that end with a word on both sides are neighbours.

Only the second half of a word may be edited in the trie of words; edits in the first
half are found in the same way in a trie of the reversed words. Each walk so begins at
a node that few words share, and the frontier stays small.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.tables import map_columns, written

LETTERS = "[A-Za-zÀ-ÿ]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PRIME = (1 << 61) - 1


def letter_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every maximal run of Latin letters with A-Z in lower case: doc_id, word. Null texts have none."""
    runs = F.regexp_extract_all(F.translate(text_column, _CAPITALS, _CAPITALS.lower()), F.lit(LETTERS), F.lit(0))
    return docs.select(F.col(id_column).alias("doc_id"), F.explode(runs).alias("word"))


def _letter(text: Column, place: Column) -> Column:
    """The code point after ``place`` letters; 0 behind the end."""
    return F.ascii(F.substring(text, place + 1, F.lit(1)))


def _bit(letter: Column) -> Column:
    """The letter's bit in a 64-bit set; letters may share bits, but none has that of the end."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.when(letter == 0, 0).otherwise(letter % 63 + 1))


def trie(words: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The lower half of a trie of ``words`` (text, seed): places, edges and ends.

    ``places`` has the branching nodes that each text passes from its middle on (text,
    depth, node, after), ``edges`` the labels from node to node (node, letter, label,
    child, after), and ``ends`` the node at which each text ends. ``after`` is the set of
    letters that follow the node or child, the end of a text included. Nodes are hashes
    of their prefixes; ``seed`` keeps tries apart.
    """
    def prefixes(columns: dict) -> dict:
        nodes = [list(accumulate(map(ord, text), lambda node, letter: (node * 1_000_003 + letter + 1) % _PRIME, initial=seed))
                 for text, seed in zip(columns["text"], columns["seed"], strict=True)]
        lows = [(len(text) - 1) // 2 for text in columns["text"]]
        return {"text": columns["text"], "low": lows, "nodes": [found[low:] for found, low in zip(nodes, lows, strict=True)]}

    paths = map_columns(words.select("text", "seed"), prefixes, "text string, low int, nodes array<long>")
    steps = paths.select("text", F.posexplode("nodes").alias("step", "node"), (F.col("low") + F.col("step")).alias("depth"))
    steps = written(steps.select("text", "depth", "node", _letter(F.col("text"), F.col("depth")).alias("letter")))
    nodes = steps.groupBy("node").agg(
        F.bit_or(_bit(F.col("letter"))).alias("after"), F.min("letter").alias("first"), F.max("letter").alias("last"))
    stops = written(steps.join(nodes.where("first < last or first = 0"), "node"))

    path = Window.partitionBy("text").orderBy("depth")
    edges = stops.select("text", "depth", "node", "letter", *(
        F.lead(name).over(path).alias(f"next_{name}") for name in ("depth", "node", "after"))).where("next_node is not null")
    edges = edges.select("node", "letter", F.substring("text", F.col("depth") + 1, F.col("next_depth") - F.col("depth")).alias("label"),
                         F.col("next_node").alias("child"), F.col("next_after").alias("after"))
    places = stops.where("first < last").select("text", "depth", "node", "after")
    ends = stops.where("letter = 0").select(F.col("text").alias("other"), "node")
    return places, written(edges.dropDuplicates(["node", "letter"])), ends


def one_edit_neighbours(words: DataFrame) -> DataFrame:
    """Pairs (text, other) of ``words`` (text, seed) that differ by one letter in the second half of text."""
    places, edges, ends = trie(words)
    text, size = F.col("text"), F.length("label")

    def states(rows: DataFrame, at: Column, node: str) -> DataFrame:
        """States at the letter ``at``, without those that the node's next letters rule out."""
        return rows.where(F.col("after").bitwiseAND(_bit(_letter(text, at))) != 0).select("text", at.alias("at"), F.col(node).alias("node"))

    at = F.col("depth")
    edited = places.where(at >= F.floor(F.length(text) / 2))
    # Leaving out a letter keeps the node; in a run of equal letters only the last one counts.
    left_out = states(edited.where((at < F.length(text)) & (_letter(text, at) != _letter(text, at + 1))), at + 1, "node")
    # Another branch's first letter stands for the word's next one, or before it.
    turned = edited.drop("after").join(edges, "node").where(F.col("letter") != _letter(text, at))

    def taken(skipped: int) -> DataFrame:
        fits = F.substring(text, at + 1 + skipped, size - 1) == F.substring("label", F.lit(2), size)
        return states(turned.where(fits & (at + skipped <= F.length(text))), at + size - 1 + skipped, "child")

    frontier = written(left_out.unionByName(taken(1)).unionByName(taken(0)))
    reached = frontier
    while not frontier.isEmpty():
        step = frontier.withColumn("letter", _letter(text, F.col("at"))).where("letter <> 0").join(edges, ["node", "letter"])
        fits = F.substring(text, F.col("at") + 1, size) == F.col("label")
        frontier = written(states(step.where(fits), F.col("at") + size, "child"))
        reached = reached.unionByName(frontier)
    return reached.where(F.col("at") == F.length(text)).join(ends, "node").select("text", "other")


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that forms (word, form) lead to from each word; every round doubles the steps taken."""
    found = written(forms.select("word", F.col("form").alias("root")))
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(found.join(further, "root", "left"))
        if moved.where("next is not null").isEmpty():
            return found
        found = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, word_column: str = "word", least_letters: int = 5, least_count: int = 3,
                      ratio: int = 2) -> DataFrame:
    """Words and the more common word that each may be a variant of: word, n, n_near, form, form_n, root.

    ``words`` has one row per occurrence. Words with fewer letters or occurrences are
    left out. Two words are near if one inserted, deleted or replaced letter (code point)
    turns one into the other; ``n_near`` counts them. ``form`` is the near word with most
    occurrences ``form_n``, of equals the first in code point order, if it occurs at least
    ``ratio`` times as often; else null. ``root`` is where the forms lead, the word itself
    without one. Nulls are no words. Other columns are ignored.
    """
    counts = words.select(F.col(word_column).alias("word")).where(F.length("word") >= least_letters).groupBy("word").agg(
        F.count("*").alias("n"))
    counts = written(counts.where(F.col("n") >= least_count))
    behind = one_edit_neighbours(counts.select(F.col("word").alias("text"), F.lit(1).alias("seed")))
    ahead = one_edit_neighbours(counts.select(F.reverse("word").alias("text"), F.lit(2).alias("seed")))
    near = behind.unionByName(ahead.select(F.reverse("text").alias("text"), F.reverse("other").alias("other"))).distinct()
    # Nodes are hashes, so pairs that merely share one go.
    near = near.where(F.levenshtein("text", "other", 1) == 1).toDF("word", "form")

    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form"))
    chosen = near.join(counts.select(F.col("word").alias("form"), F.col("n").alias("form_n")), "form").groupBy("word").agg(
        F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.rank") >= ratio * F.col("n")
    found = written(counts.join(chosen, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.form")).alias("form"), F.when(common, -F.col("best.rank")).alias("form_n")))
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
