"""Spelling variants: words that differ by one letter, and the usual form of each.

All words go into two tries, one read forwards and one backwards, whose nodes are
numbered. Cutting a word at a place gives a pair of nodes, one for what is before
and one for what is after. Two words of equal length that share the pair around a
skipped letter differ in that letter alone; a word whose cut shares that pair lacks
it. So neighbours are found by equality of two integers, exactly, and a word
costs as many pairs as it has letters. At most one word for each letter of the
alphabet meets at a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import takewhile
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointcluster.llm.tables import Scratch

#: Words shorter or rarer than this are left out.
SHORTEST, RAREST = 7, 2
#: A variant's usual form occurs at least this many times as often.
TIMES = 10
#: Node numbers within one range of the sorted words have this many bits.
_NODE_BITS = 40


def count_words(documents: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``word, n``: occurrences of Latin words of at least ``shortest`` letters in the whole ``text`` of all rows.

    A word is a longest run of A-Z, a-z and U+00C0 to U+00FF, with A-Z as a-z; all
    other letters stay as they are. Null texts have no words.
    """
    found = documents.select(F.explode(F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{shortest},}}"), F.lit(0))).alias("word"))
    return found.groupBy(F.translate("word", ascii_uppercase, ascii_lowercase).alias("word")).agg(F.count(F.lit(1)).alias("n"))


def trie_nodes(scratch: Scratch, words: DataFrame, key: Column, nodes: str, order: str) -> DataFrame:
    """``words`` with ``nodes``, the trie nodes of every beginning of ``key``, from the root on.

    ``key`` must be distinct. Keys are sorted in ranges, so the beginnings that a key
    shares with the one before it have their numbers already. Only where a range
    begins are they unknown: the driver passes them on, from two keys for each range.
    ``order`` gets numbers in the order of the keys.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, path, used = "", [0], 0
        for batch in batches:
            found = []
            for word in batch.column("_key").to_pylist():
                same = sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(last, word)))
                new = len(word) - same
                path = path[: same + 1] + list(range(used + 1, used + new + 1))
                last, used = word, used + new
                found.append(path)
            yield batch.append_column("_path", pa.array(found, pa.list_(pa.int64())))

    ranges = words.withColumn("_key", key).repartitionByRange("_key").sortWithinPartitions("_key")
    ranges = ranges.withColumn(order, F.monotonically_increasing_id())
    schema = ranges.withColumn("_path", F.array(F.lit(0).cast("long"))).schema
    local = scratch.keep(ranges.mapInArrow(number, schema).withColumn("_range", F.shiftright(order, 33)))
    edges = local.groupBy("_range").agg(
        F.min_by("_key", order).alias("first"), F.max_by("_key", order).alias("last"), F.max_by("_path", order).alias("path")
    )
    shared, last, path = [], "", [0]
    for edge in sorted(edges.collect(), key=lambda edge: edge["_range"]):
        # A range's first key has the numbers 0, 1, ... for its own beginnings.
        same = sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(last, edge["first"])))
        known = path[: same + 1]
        shared.append((edge["_range"], known))
        path = [known[x] if x < len(known) else (edge["_range"] << _NODE_BITS) + x for x in edge["path"]]
        last = edge["last"]
    known = words.sparkSession.createDataFrame(shared, "_range long, _known array<long>")
    number_of = F.transform(
        "_path",
        lambda x: F.when(x < F.size("_known"), F.get("_known", x.cast("int"))).otherwise(F.shiftleft("_range", _NODE_BITS) + x),
    )
    return local.join(F.broadcast(known), "_range").select(*words.columns, order, number_of.alias(nodes))


def near_words(words: DataFrame) -> DataFrame:
    """``place, n_near, best`` for words that have near words.

    ``words`` has ``place, word, n`` and the nodes of its beginnings (``heads``) and
    endings (``tails``), both from the empty one on. ``best`` is the near word with the
    largest ``n`` (ties: the lowest ``place``), as ``n`` and the negative ``place``.
    """
    letters = F.split("word", "")
    cuts = words.select("place", "n", "heads", "tails", letters.alias("letters"), F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    head, rest = F.get("heads", F.col("at")), F.size("tails") - 1 - F.col("at")
    # Leaving out any letter of a run of equal ones gives the same word: only the last one counts.
    last = F.coalesce(F.get("letters", F.col("at")) != F.get("letters", F.col("at") + 1), F.lit(True))
    pairs = cuts.select(
        "place",
        "n",
        head.alias("head"),
        F.inline(
            F.array(
                F.struct(F.get("tails", rest).alias("tail"), F.lit(True).alias("whole"), F.lit(False).alias("last")),
                F.struct(F.get("tails", rest - 1).alias("tail"), F.lit(False).alias("whole"), last.alias("last")),
            )
        ),
    ).where("tail is not null")
    member = F.struct("n", (-F.col("place")).alias("before"), "whole", "last")
    met = pairs.groupBy("head", "tail").agg(F.collect_list(member).alias("members")).where(F.size("members") > 1)
    one = met.select("members", F.explode("members").alias("own"))

    def near(other: Column) -> Column:
        own = F.col("own")
        replaced = ~own["whole"] & ~other["whole"]
        return (own["before"] != other["before"]) & (replaced | (own["whole"] & other["last"]) | (other["whole"] & own["last"]))

    found = one.select((-F.col("own.before")).alias("place"), F.filter("members", near).alias("near")).where(F.size("near") > 0)
    best = F.array_max(F.transform("near", lambda other: F.struct(other["n"].alias("n"), other["before"].alias("before"))))
    found = found.select("place", F.size("near").cast("long").alias("n_near"), best.alias("best"))
    return found.groupBy("place").agg(F.sum("n_near").alias("n_near"), F.max("best").alias("best"))


def spelling_variants(counts: DataFrame, rarest: int = RAREST, times: int = TIMES) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word of ``counts`` (``word, n``) with ``n >= rarest``.

    Words are near if one inserted, deleted or replaced letter turns one into the
    other; ``n_near`` counts them. ``form`` is the near word of largest ``n`` (ties: first
    in code-point order) if that is at least ``times`` the word's own ``n`` (``form_n``), or
    else null. ``root`` follows forms to the last one. Rows of one word are added up; a null
    word is left out. An empty table gives an empty result.
    """
    if times < 2:
        raise ValueError("times must be at least 2")
    scratch = Scratch(counts.sparkSession, "spelling")
    counts = counts.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= rarest)
    heads = trie_nodes(scratch, counts, F.col("word"), "heads", "place")
    words = scratch.keep(trie_nodes(scratch, heads, F.reverse("word"), "tails", "_back").drop("_back"))
    near = near_words(words)
    best = F.col("best")
    usual = best["n"] >= times * F.col("n")
    linked = scratch.keep(
        words.select("place", "word", "n")
        .join(near, "place", "left")
        .select("place", "word", "n", "n_near", F.when(usual, -best["before"]).alias("next"), F.when(usual, best["n"]).alias("form_n"))
    )
    forms = linked.where("next is not null").select("place", "next")
    # Each step leads to a word that is ``times`` as frequent, so there are few.
    most, steps = linked.agg(F.max("n")).first()[0] or 0, 0
    while most >= times * max(rarest, 1):
        most, steps = most // times, steps + 1
    roots = forms
    for _ in range(steps - 1):
        onward = forms.select(F.col("place").alias("next"), F.col("next").alias("_onward"))
        roots = roots.join(onward, "next", "left").select("place", F.coalesce("_onward", "next").alias("next"))
    names = linked.select("place", "word")
    form = forms.join(names.select(F.col("place").alias("next"), F.col("word").alias("form")), "next").select("place", "form")
    root = roots.join(names.select(F.col("place").alias("next"), F.col("word").alias("root")), "next").select("place", "root")
    return scratch.finish(
        linked.join(form, "place", "left")
        .join(root, "place", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
    )
