"""Removing lines that repeat an earlier line of the corpus, by an exact set-similarity join in built-in functions.

A line is the set of its words, and two lines match if their Jaccard similarity reaches a threshold.

1. Lines are split into words once. Of the lines with the same words only the first goes on, so a line with any
   number of copies costs one row.
2. The prefix, length, positional and bitmap filters of ``set_filters`` leave the lines that may match some other.
3. Those are put in clusters by their commonest signature, the *anchor*. Each is verified against the earlier lines
   of its own cluster and, if none matches, routed to every other cluster that may hold a match for that very line.

Filtering and verifying are semi-joins, which stop at a line's first partner and never write out the pairs of a group.
They and the routing run in passes that free their shuffle files, which keeps those in proportion to the corpus.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    explode_outer,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from marketloom.functions.columns import alias_columns
from marketloom.llm import set_filters
from marketloom.llm.documents import (
    DOC_KEY_COLUMNS,
    WORD_PATTERN,
    key_columns,
    text_or_empty,
    unpack_documents,
    join_decisions,
)
from marketloom.operators.summaries import union_by_name
from marketloom.sources.scratch import Scratch, store

# A larger cluster is dealt into parts of about this many lines.
_PART_LINES = 500
# A line's words are copied for every part that it visits. One pass copies about this share of the corpus's words.
_VISIT_SHARE, _LEAST_VISIT_WORDS = 0.4, 10_000_000
# When lines are routed, a line that meets a cluster at one signature takes the room of so many words.
_MEETING_WORDS = 3
_MEMBER_COLUMNS = ["anchor", "part", "place", "home", "bitmap"]


def dedup_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove every line whose set of words has a Jaccard similarity of ``threshold`` or more with an earlier line.

    Lines end at line feeds; words are separated by ASCII white space and compared as they stand. Lines are in the
    order of doc_id and then of their place in the text, and an earlier line counts whether or not it stays itself.

    Returns the input columns with ``text`` rewritten, plus ``n_lines`` (lines with a word) and ``n_removed``;
    input columns of those names are replaced. Lines without words always stay, and a null text stays null. Null ids
    come last, and different texts under one id are ordered by a hash. Rows that repeat both id and text are one
    document and each get its result. Texts and lines of any length are compared whole. No rows give no rows.
    """
    if not set_filters.MIN_THRESHOLD <= threshold <= 1:
        raise ValueError(f"threshold must be from {set_filters.MIN_THRESHOLD} to 1")
    rows = join_decisions(
        docs,
        _find_lines_to_keep(docs, Fraction(threshold).limit_denominator(10_000)),
        "left",
    )
    rows = rows.select(
        "doc",
        coalesce("kept", array()).alias("kept"),
        _split_lines("doc.text").alias("lines"),
    )
    lines = col("lines")
    others = array_except(sequence(lit(0), size(lines) - 1), "kept")
    rows = rows.withColumn(
        "blank", F.filter(others, lambda number: ~lines[number].rlike(WORD_PATTERN))
    )
    staying = transform(
        sort_array(concat("kept", "blank")), lambda number: lines[number]
    )
    n_lines = (size(lines) - size("blank")).cast("long")
    n_removed = n_lines - size("kept")
    text = when(n_removed > 0, array_join(staying, "\n")).otherwise(col("doc.text"))
    return unpack_documents(rows, text=text, n_lines=n_lines, n_removed=n_removed)


def _find_lines_to_keep(docs: DataFrame, threshold: Fraction) -> DataFrame:
    """Per document, the numbers of the lines that match no earlier one."""
    with Scratch() as scratch:
        coded = scratch.store(_distinct_lines(docs), compression="none")
        lines = coded.filter(col("size") > 0)
        words_per_pass = max(_total_words(lines) * _VISIT_SHARE, _LEAST_VISIT_WORDS)
        places = scratch.store(
            lines.select("line", struct(*DOC_KEY_COLUMNS, "number").alias("place"))
        )
        signed = set_filters.find_candidate_lines(
            lines, threshold, scratch.store, lambda: scratch.release(coded)
        )

        hosts = scratch.store(set_filters.aggregate_signature_cells(signed))
        turns = _build_pass_filters(
            max(
                set_filters.estimate_max_shuffle_rows(hosts)
                * _MEETING_WORDS
                / words_per_pass,
                1,
            ),
            "line",
        )
        routes = union_by_name(
            [
                scratch.store(
                    set_filters.find_neighbour_anchors(
                        signed.filter(due), threshold, hosts
                    )
                )
                for due in turns
            ]
        )
        suspects = scratch.store(
            signed.drop("signatures")
            .join(routes, "line", "left_semi")
            .join(places, "line")
        )
        scratch.release(signed, hosts)
        clusters = alias_columns(
            parts=ceil(count("*") / _PART_LINES), earliest=F.min("place")
        )
        clusters = scratch.store(suspects.groupBy("anchor").agg(*clusters))
        members = scratch.store(
            _load_cluster_members(
                docs,
                scratch.store(_assign_cluster_parts(suspects.join(clusters, "anchor"))),
            )
        )

        settled = scratch.store(_find_earlier_matches(members, members, threshold))
        visits = _build_probes(
            suspects.join(settled, "place", "left_anti"), routes, clusters
        )
        matched = settled
        for due in _build_pass_filters(
            _total_words(visits) / words_per_pass, "anchor", "part"
        ):
            visitors = visits.filter(due).join(
                members.filter("home").select("place", "bitmap", "words"), "place"
            )
            matched = matched.union(
                scratch.store(
                    _find_earlier_matches(visitors, members.filter(due), threshold)
                )
            )
        matched = matched.select("place.*")

        numbers = union_by_name(
            [places.select("place.*"), matched.withColumnRenamed("number", "matched")]
        )
        kept = array_except(collect_list("number"), collect_list("matched"))
        # A document's lines lie scattered, so collecting them before the shuffle as well would save nothing.
        return store(
            numbers.repartition(*DOC_KEY_COLUMNS)
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(kept.alias("kept"))
        )


def _total_words(lines: DataFrame) -> int:
    return lines.agg(F.sum("size")).first()[0] or 0


def _build_pass_filters(loads: float, *keys: str) -> list[Column]:
    """For each of the passes that so many full loads take, the test for the rows that are due in it."""
    passes = math.ceil(loads)
    return [pmod(xxhash64(*keys), passes) == turn for turn in range(passes)]


def _split_lines(column: str) -> Column:
    return split(text_or_empty(column), "\n")


def _word_set(line: str) -> Column:
    """The distinct 64-bit hashes of the line's words."""
    # Java splits at one plain character without a regular expression, and most lines have no other white space.
    other_space = reduce(
        or_, (col(line).contains(character) for character in "\t\v\f\r")
    )
    words = split(line, when(other_space, r"\s").otherwise(" "))
    hashes = array_distinct(transform(words, lambda word: xxhash64(word)))
    return array_remove(hashes, xxhash64(lit("")))


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """The first line with each list of distinct words, with their ``codes`` and a ``line`` id."""
    lines = docs.select(*key_columns(), _split_lines("text").alias("lines"))
    lines = lines.select(
        *DOC_KEY_COLUMNS, posexplode_outer("lines").alias("number", "content")
    )
    lines = lines.select(
        *DOC_KEY_COLUMNS, "number", _word_set("content").alias("words")
    )
    identity = {
        "digest": xxhash64("words"),
        "check": F.hash("words"),
        "size": size("words"),
    }
    lines = lines.select(
        *DOC_KEY_COLUMNS,
        "number",
        *alias_columns(**identity, codes=set_filters.to_word_codes("words")),
    )
    copy = row_number().over(
        Window.partitionBy(*identity).orderBy(*DOC_KEY_COLUMNS, "number")
    )
    firsts = lines.withColumn("copy", copy).filter("copy = 1")
    return firsts.select(
        *DOC_KEY_COLUMNS,
        "number",
        monotonically_increasing_id().alias("line"),
        "size",
        "codes",
    )


def _all_part_ids() -> Column:
    return sequence(lit(0), col("parts") - 1)


def _assign_cluster_parts(lines: DataFrame) -> DataFrame:
    """Per document, its lines in each ``part`` of each cluster. A cluster's earliest line is in all its parts."""
    own_part = pmod(xxhash64("place"), col("parts"))
    parts = when(col("place") == col("earliest"), _all_part_ids()).otherwise(
        array(own_part)
    )
    wanted = lines.select("*", "place.*", explode(parts).alias("part")).withColumn(
        "home", col("part") == own_part
    )
    return wanted.groupBy(*DOC_KEY_COLUMNS).agg(
        collect_list(struct(*_MEMBER_COLUMNS)).alias("wanted")
    )


def _load_cluster_members(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``words`` of the wanted lines. ``wanted`` is stored, so its size tells whether the texts need sorting."""
    rows = join_decisions(docs.select("doc_id", "text"), wanted).select(
        "wanted", _split_lines("doc.text").alias("lines")
    )
    rows = rows.select("lines", inline("wanted"))
    # Taken out of its document first, a line is not copied together with all the others.
    rows = rows.select(
        *_MEMBER_COLUMNS,
        explode_outer(F.slice("lines", col("place.number") + 1, 1)).alias("content"),
    )
    return rows.select(*_MEMBER_COLUMNS, _word_set("content").alias("words"))


def _build_probes(
    unsettled: DataFrame, routes: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Where else each line must look: all parts of its cluster, if several, and of neighbours with earlier lines."""
    routes = routes.join(clusters.withColumnRenamed("anchor", "other"), "other").filter(
        "anchor != other OR parts > 1"
    )
    visits = (
        unsettled.drop("anchor")
        .join(routes, "line")
        .filter(col("earliest") < col("place"))
    )
    return visits.select(
        "place", "size", *alias_columns(anchor="other", part=explode(_all_part_ids()))
    )


def _find_earlier_matches(
    visitors: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """The ``place`` of each visitor that matches an earlier member of the part that it is in."""
    a_size = size("a.words").cast("long")
    b_size = size("b.words")
    overlaps = (least(a_size, b_size), size(array_intersect("a.words", "b.words")))
    tests = [expr("a.anchor = b.anchor AND a.part = b.part AND b.place < a.place")]
    tests.append(
        set_filters.passes_bitmap_filter(
            expr("a.bitmap ^ b.bitmap"), a_size + b_size, threshold
        )
    )
    tests += [
        set_filters.meets_jaccard_threshold(overlap, a_size + b_size, threshold)
        for overlap in overlaps
    ]
    return (
        visitors.alias("a").join(members.alias("b"), tests, "left_semi").select("place")
    )
