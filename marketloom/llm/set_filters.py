"""Filters that rule out pairs of sets whose Jaccard similarity cannot reach a threshold ``t``, and never one that can.

Every set is ordered by the rarity of its words over all sets, rarest first.

*Prefix filter.* A word that is in only one of two matching sets separates at most one shared word from the next.
There are fewer such words than shared ones, so some shared word has the same successor in both sets, and the first
of them is among the rarest ``2 (1 - t) n + 1`` of either set's ``n`` words. Sets are joined on these words together
with their successors. Far fewer unrelated sets have such a *signature* in common than have a single word. With each
further word in the prefixes, one more signature must be shared.

*Length, positional and bitmap filters* each bound the overlap from above, inside the join condition.

The filters see a short code for each distinct word. Words that share a code can only make sets look more alike.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    bit_and,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    expr,
    floor,
    get,
    greatest,
    lit,
    max_by,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from marketloom.functions.columns import alias_columns
from marketloom.operators.skew import fits_broadcast, fits_hash_join, is_hot_key
from marketloom.operators.summaries import union_by_name
from marketloom.sources.scratch import Scratch, store

MIN_THRESHOLD = 0.55

# A word's code and, above it, its rarity make one 32-bit sort key.
_CODE_BITS = 25
# Codes are counted by bucket, which bounds the table that tasks look them up in. Any order that all sets share
# gives the same result; a rarer prefix only means fewer candidates.
_RARITY_BUCKETS = 1 << 15
# A prefix entry packs a 40-bit signature, the set's size and the word's position into one long, to keep the largest
# shuffle small. Sizes and positions that do not fit are given as the most that does, and pass every filter.
_COUNT_BITS = 12
_MAX_COUNT = (1 << _COUNT_BITS) - 1
# Anchors are ranked by one long: the number of lines that share a signature, above the signature itself.
_SIGNATURE_BITS = 64 - 2 * _COUNT_BITS
_MAX_SIGNATURE_FREQUENCY = 1 << (62 - _SIGNATURE_BITS)
# A bitmap of 64 bits says little about larger sets, so two of those must share several signatures.
_LARGE_SET, _LARGE_SET_SIGNATURES = 80, 3
# Hot signatures are sought in so many sets. That steers how work is divided, never what comes out.
_HOT_SAMPLE_SETS = 100_000
# Prefix entries take more room than the texts, so they are joined in passes that each free their shuffle files.
_NUM_PASSES = 3


def to_word_codes(word_hashes: str) -> Column:
    return transform(
        word_hashes, lambda word: shiftrightunsigned(word, 64 - _CODE_BITS).cast("int")
    )


def meets_jaccard_threshold(
    overlap: Column, sizes: Column, threshold: Fraction
) -> Column:
    """Whether two sets whose sizes add up to ``sizes`` match if they share ``overlap`` words."""
    return (
        overlap.cast("long") * (threshold.numerator + threshold.denominator)
        >= sizes * threshold.numerator
    )


def passes_bitmap_filter(
    differing: Column, sizes: Column, threshold: Fraction
) -> Column:
    """Two sets differ in at least as many words as their bitmaps do in bits."""
    low, high = threshold.as_integer_ratio()
    return bit_count(differing) * (high + low) <= sizes * (high - low)


def find_candidate_lines(
    lines: DataFrame,
    threshold: Fraction,
    keep: Callable[[DataFrame], DataFrame] = store,
    after_reading: Callable[[], None] = lambda: None,
) -> DataFrame:
    """The lines that pass all filters with some other: their ``size``, ``bitmap`` and the ``signatures`` concerned.

    A line's ``anchor`` is the commonest of these. Lines with a passage in common thus have few anchors between them,
    however many they are and whatever else each shares with some other.

    ``lines`` is a stored table of ``line`` ids, given out in no meaningful order, their ``size`` and their ``codes``.
    ``after_reading`` is called as soon as that table is no longer needed. The result is stored by ``keep``.
    """
    signature, size, _ = _unpack_entry("entry")
    partner = _is_candidate_pair(threshold) & (col("a.line") != col("b.line"))
    most_company = lit(_MAX_SIGNATURE_FREQUENCY).cast("long")
    company = F.least(F.count("*").over(Window.partitionBy(signature)), most_company)
    with Scratch() as scratch:
        prefixes = scratch.store(
            _build_prefixes(lines, _build_rarity_table(lines), threshold),
            compression="none",
        )
        after_reading()
        entries = _explode_prefix_entries(prefixes, threshold)
        # The entries of hot signatures all stay, and skip the join.
        hot = is_hot_key(
            _explode_prefix_entries(
                prefixes.filter(col("line") < _HOT_SAMPLE_SETS), threshold
            ),
            signature,
        )
        close = [entries.filter(hot).withColumn("company", most_company)]
        passes = 1 if fits_broadcast(prefixes) else _NUM_PASSES
        for turn in range(passes):
            cold = entries.filter((pmod(signature, passes) == turn) & ~hot)
            others = (
                cold.alias("b").hint("shuffle_hash")
                if fits_hash_join(prefixes)
                else cold.alias("b")
            )
            partnered = cold.alias("a").join(others, partner, "left_semi")
            close.append(scratch.store(partnered.withColumn("company", company)))
        anchor = max_by(signature, shiftleft("company", _SIGNATURE_BITS) - signature)
        figures = alias_columns(
            size=F.max(size),
            bitmap=F.max("bitmap"),
            signatures=collect_list(signature),
            anchor=anchor,
        )
        smallest_partner = col("size") * threshold.numerator / threshold.denominator
        gathered = (
            union_by_name(close).repartition("line").groupBy("line").agg(*figures)
        )
        return keep(
            gathered.filter(
                F.size("signatures") > _extra_signature_count(smallest_partner)
            )
        )


def aggregate_signature_cells(suspects: DataFrame) -> DataFrame:
    """For each ``signature`` and ``anchor``: how many lines have both, and bounds on their sizes and bitmaps."""
    sizes = alias_columns(
        size=F.max("size"),
        least=F.min("least"),
        entries=F.count("*"),
        repeats=F.max("repeats"),
    )
    summary = [*sizes, *alias_columns(all=bit_and("all"), any=bit_or("any"))]
    return (
        _build_single_line_cells(suspects).groupBy("signature", "anchor").agg(*summary)
    )


def estimate_max_shuffle_rows(hosts: DataFrame) -> int:
    """The most rows that ``neighbours`` shuffles for all the lines that the cells ``hosts`` were made of."""
    by_signature = hosts.groupBy("signature").agg(
        (F.sum("entries") * F.count("*")).alias("meetings")
    )
    return by_signature.agg(F.sum("meetings")).first()[0] or 0


def find_neighbour_anchors(
    suspects: DataFrame, threshold: Fraction, hosts: DataFrame | None = None
) -> DataFrame:
    """For suspects grouped by an ``anchor``: each anchor with every ``other`` whose lines may match one of its own.

    Given the ``cells`` of all groups as ``hosts``, the suspects may be any of their lines, and each ``line`` gets only
    the neighbours that it may match itself.

    An anchor is its own neighbour if two of its lines may match. In a large corpus a large set shares each of its
    signatures with some other by chance, so here it must share several with the same group.
    """
    if hosts is None:
        own = aggregate_signature_cells(suspects)
        hosts = aggregate_signature_cells(suspects)
        keys = ["a.anchor"]
    else:
        own = _build_single_line_cells(suspects)
        keys = ["a.line", "a.anchor"]
        hosts = hosts.hint("shuffle_hash") if fits_hash_join(hosts) else hosts
    # The bits in which every line of one cell differs from every line of the other.
    possible = passes_bitmap_filter(
        expr("(a.all & ~b.any) | (b.all & ~a.any)"), expr("a.size + b.size"), threshold
    )
    possible |= greatest("a.size", "b.size") == _MAX_COUNT
    distinct_lines = expr("a.anchor != b.anchor OR b.entries > 1")
    pairs = (
        own.alias("a")
        .join(hosts.alias("b"), "signature")
        .filter(distinct_lines & possible)
    )
    # Where words have the same code, two lines can share one signature several times.
    shared = 1 + F.least("a.repeats", "b.repeats")
    enough = F.sum(shared) > _extra_signature_count(
        F.min(F.least("a.least", "b.least"))
    )
    return (
        pairs.groupBy(*keys, *alias_columns(other="b.anchor"))
        .agg(enough.alias("enough"))
        .filter("enough")
        .drop("enough")
    )


def _build_single_line_cells(suspects: DataFrame) -> DataFrame:
    """A cell of one line for each of that line's distinct signatures."""
    lines = suspects.withColumn("distinct", array_distinct("signatures"))
    repeats = F.size("signatures") - F.size("distinct")
    lines = lines.select(
        "*", *alias_columns(least="size", all="bitmap", any="bitmap", repeats=repeats)
    ).drop("signatures")
    return lines.withColumn("signature", explode("distinct")).drop("distinct")


def _rarity_bucket(code: Column) -> Column:
    return code.bitwiseAND(_RARITY_BUCKETS - 1)


def _build_rarity_table(lines: DataFrame) -> Column:
    """A constant array with the logarithm of each bucket's number of lines, shifted to lie above a code."""
    counts = dict(
        lines.select(explode("codes").alias("code"))
        .groupBy(_rarity_bucket(col("code")))
        .count()
        .collect()
    )
    least = min(counts.values(), default=1)
    levels = (
        min(int(4 * math.log2(counts.get(bucket, least) / least)), 63)
        for bucket in range(_RARITY_BUCKETS)
    )
    # Parsed once by the optimizer; an array literal would be built with one call to the JVM per element.
    return split(lit(",".join(str(level << _CODE_BITS) for level in levels)), ",").cast(
        "array<int>"
    )


def _extra_signature_count(size: Column) -> Column:
    return when(size > _LARGE_SET, _LARGE_SET_SIGNATURES - 1).otherwise(0)


def _last_prefix_position(threshold: Fraction) -> Column:
    size, spare = col("size"), 2 * (1 - threshold)
    return (size.cast("long") * spare.numerator / spare.denominator).cast(
        "int"
    ) + _extra_signature_count(size)


def _build_prefixes(lines: DataFrame, rarity: Column, threshold: Fraction) -> DataFrame:
    """Each line's ``bitmap``, and the ``ordered`` words of its prefix with the successor of the last."""

    def sort_key(code: Column) -> Column:
        # Known not to be null, the keys are sorted as plain integers.
        return coalesce(rarity[_rarity_bucket(code)].bitwiseOR(code), lit(0))

    def flip_bit(bitmap: Column, code: Column) -> Column:
        return bitmap.bitwiseXOR(call_function("shiftleft", lit(1).cast("long"), code))

    bitmap = aggregate("codes", lit(0).cast("long"), flip_bit)
    ordered = F.slice(
        sort_array(transform("codes", sort_key)),
        1,
        _last_prefix_position(threshold) + 2,
    )
    return lines.select("line", "size", *alias_columns(bitmap=bitmap, ordered=ordered))


def _explode_prefix_entries(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """A row for each word of a line's prefix, with an ``entry`` for it and its successor, and the line's bitmap."""
    entries = prefixes.withColumn(
        "position", explode_outer(sequence(lit(0), _last_prefix_position(threshold)))
    )
    pair = xxhash64(get("ordered", "position"), get("ordered", col("position") + 1))
    size, position = (F.least(count, lit(_MAX_COUNT)) for count in ("size", "position"))
    entry = (
        pair.bitwiseAND(-1 << 2 * _COUNT_BITS)
        .bitwiseOR(shiftleft(size, _COUNT_BITS))
        .bitwiseOR(position)
    )
    return entries.select(entry.alias("entry"), "bitmap", "line")


def _unpack_entry(entry: str) -> tuple[Column, Column, Column]:
    """An entry's signature, size and position."""
    size = shiftright(entry, _COUNT_BITS).bitwiseAND(_MAX_COUNT)
    return shiftright(entry, 2 * _COUNT_BITS), size, col(entry).bitwiseAND(_MAX_COUNT)


def _is_candidate_pair(threshold: Fraction) -> Column:
    """The filters on two prefix entries ``a`` and ``b``. Matching sets pass them at their first shared signatures."""
    (a_signature, a_size, a_at), (b_signature, b_size, b_at) = _unpack_entry(
        "a.entry"
    ), _unpack_entry("b.entry")
    sizes = a_size + b_size
    smaller = F.least(a_size, b_size)
    by_bitmap = passes_bitmap_filter(
        col("a.bitmap").bitwiseXOR(col("b.bitmap")), sizes, threshold
    )
    by_length = meets_jaccard_threshold(smaller, sizes, threshold)
    # An earlier shared word is followed by one that is not shared, unless it starts a shared signature itself.
    shared_before = F.least(
        a_at, b_at, floor((a_at + b_at + _extra_signature_count(smaller)) / 3)
    )
    by_position = meets_jaccard_threshold(
        shared_before + F.least(a_size - a_at, b_size - b_at), sizes, threshold
    )
    too_large_to_tell = greatest(a_size, b_size) == _MAX_COUNT
    return (a_signature == b_signature) & (
        (by_bitmap & by_length & by_position) | too_large_to_tell
    )
