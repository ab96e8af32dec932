"""Extract the main text of web pages by removing boilerplate shared across pages of the same host.

Pages are parsed into blocks before the shuffle, so only their text is shuffled. The words and block markers of a
host's pages are then concatenated into one token stream, and a suffix array gives, for every word, the number of
distinct pages that share an n-gram containing it. Blocks covered by repeated n-grams are removed as boilerplate.

A large host is hash-partitioned into groups, each with its own suffix array. N-gram fingerprints and article word
counts are aggregated across the groups, so every decision is still based on the whole host.

Repetition cannot detect reader comments, one-off adverts, or any boilerplate on a single-page host. The remaining
blocks are therefore also filtered by markup, where it declares menus, comments or an article.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    lower,
    make_valid_utf8,
    pmod,
    regexp_extract,
    when,
    xxhash64,
)

from marketloom.functions.columns import alias_columns
from marketloom.llm.documents import limit_arrow_batch_size, text_or_empty
from marketloom.llm.html_blocks import PLAIN, extract_blocks
from marketloom.llm.packed import (
    NOT_SPACE,
    PackedTexts,
    positions_within_groups,
    mix64,
    windows,
)
from marketloom.llm.suffix_array import count_pages_per_ngram
from marketloom.sources.scratch import store

_HOST_PATTERN = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
# Pages are counted in two scopes: per host (this scope id) and per layout. Fingerprints are offset by their scope id.
_UNSPLIT_HOST_GROUP = 0
# Sentinel fingerprint present on every page, so its count is the number of distinct pages in the scope.
_EVERY_PAGE = 0
# Sentinel fingerprint for the template margin: how far template text exceeds other text in the scope's articles.
_TEMPLATE_LEAD = 1
_GROUP_KEYS = ["site", "group"]


@dataclass(frozen=True)
class BoilerplateConfig:
    """A block is boilerplate if ``coverage`` of its words lie in repeated sequences of at least ``min_tokens`` tokens.

    Outside the article, a sequence only has to appear on ``min_pages`` distinct pages. Articles quote and copy each
    other, so inside one it must be part of the template: present on at least ``template_pages`` pages, and on
    ``template_share`` of the host's pages or of those with the same layout.
    """

    min_tokens: int = 8
    coverage: float = 0.8
    min_pages: int = 2
    template_share: float = 0.8
    template_pages: int = 5


def extract_main_text(
    pages: DataFrame,
    config: BoilerplateConfig = BoilerplateConfig(),
    pages_per_task: int = 200,
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text``, ``n_blocks`` and ``n_repeated`` (boilerplate blocks) for each input row.

    The text consists of the blocks retained from the full ``html``, in page order, one per line. Within a host, pages
    with and without article markup are treated as separate templates. A task handles about ``pages_per_task`` pages.

    Null or empty HTML yields empty text, and malformed HTML is parsed on a best-effort basis. Pages whose URL is null
    or has no host are treated as one host. Pages with identical content are counted once, so duplicates do not mark
    each other as boilerplate. Rows with null or duplicate ids are preserved, other columns are ignored, and empty
    input yields empty output.
    """

    def extract_group(group: pa.Table, host_counts: pa.Table) -> pa.Table:
        return _PageGroup(group, config).texts(host_counts)

    groups = _assign_page_groups(limit_arrow_batch_size(pages), pages_per_task).groupBy(
        *_GROUP_KEYS
    )
    repeat_counts = _count_repeated_fingerprints(groups, config)
    margins = _apply_to_split_groups(
        groups, config, _PageGroup.leads, ["fingerprint", "count"], repeat_counts
    )
    margins = margins.withColumn(
        "count", F.sum("count").over(Window.partitionBy("site", "fingerprint"))
    )
    output_columns = lit("").alias("text"), *(
        lit(0).cast("long").alias(name) for name in ("n_blocks", "n_repeated")
    )
    schema = pages.select("page_id", "url", *output_columns).schema.toNullable()
    return groups.cogroup(
        _repartition_and_group(repeat_counts.unionByName(margins))
    ).applyInArrow(extract_group, schema)


def _count_repeated_fingerprints(
    groups: GroupedData, config: BoilerplateConfig
) -> DataFrame:
    """Return the candidate fingerprints of each group of a split host, with their page ``count`` across all groups."""

    def is_first_group(*keys: str) -> Column:
        return col("group") == F.min("group").over(Window.partitionBy("site", *keys))

    scope_keys = ["site", "scope"]
    scope_window = Window.partitionBy(*scope_keys)
    group_count = count("*").over(Window.partitionBy(*scope_keys, "content"))
    members = _apply_to_split_groups(
        groups, config, _PageGroup.members, ["scope", "content"]
    )
    members = members.select(
        "*", *alias_columns(homes=group_count, once=is_first_group("scope", "content"))
    )
    shared_contents = collect_list(when(col("homes") > 1, col("content")))
    group_stats = members.groupBy(*scope_keys, "group").agg(
        *alias_columns(here=count("*"), once=count_if("once"), spread=shared_contents)
    )

    # Each group reports fingerprints that reach its proportional share of half the template threshold. Unreported
    # counts then sum to less than half, so a template's reported counts reach the other half under any partitioning.
    template_threshold = greatest(
        lit(config.template_pages),
        config.template_share * F.sum("once").over(scope_window),
    )
    group_share = col("here") / F.sum("here").over(scope_window)
    group_stats = group_stats.select(
        *scope_keys,
        "group",
        "spread",
        *alias_columns(least=ceil(template_threshold), part=group_share),
    )
    local_counts = _apply_to_split_groups(
        groups,
        config,
        _PageGroup.common,
        ["scope", "fingerprint", "count", "least"],
        group_stats,
    )
    totals = local_counts.groupBy(*scope_keys, "fingerprint", "least").agg(
        F.sum("count").alias("count")
    )
    candidates = (
        totals.where("2 * count >= least")
        .groupBy(*scope_keys)
        .agg(collect_list("fingerprint").alias("wanted"))
    )

    occurrences = _apply_to_split_groups(
        groups,
        config,
        _PageGroup.visits,
        ["fingerprint", "content", "count"],
        group_stats.join(candidates, scope_keys, "left"),
    )
    occurrences = occurrences.withColumn(
        "count",
        when(is_first_group("fingerprint", "content"), col("count")).otherwise(0),
    )
    counts = occurrences.groupBy(*_GROUP_KEYS, "fingerprint").agg(
        F.sum("count").alias("count")
    )
    return counts.withColumn(
        "count", F.sum("count").over(Window.partitionBy("site", "fingerprint"))
    ).where("count > 1")


def _apply_to_split_groups(
    groups: GroupedData,
    config: BoilerplateConfig,
    func: Callable,
    columns: list[str],
    side_input: DataFrame | None = None,
) -> DataFrame:
    """Apply ``func`` to each group of a split host and its ``side_input`` rows, returning the integer ``columns``."""
    output_columns = [*_GROUP_KEYS, *columns]

    def apply_to_group(group: pa.Table, *side_tables: pa.Table) -> pa.Table:
        if not group["split"][0].as_py():
            return pa.schema(dict.fromkeys(output_columns, pa.int64())).empty_table()
        result = func(_PageGroup(group, config), *side_tables).assign(
            **{name: group[name][0].as_py() for name in _GROUP_KEYS}
        )
        return pa.table(
            {name: result[name].to_numpy(np.int64) for name in output_columns}
        )

    schema = ", ".join(f"{name} long" for name in output_columns)
    if side_input is None:
        return groups.applyInArrow(lambda group: apply_to_group(group), schema)
    return groups.cogroup(_repartition_and_group(side_input)).applyInArrow(
        lambda group, side_table: apply_to_group(group, side_table), schema
    )


def _repartition_and_group(rows: DataFrame) -> GroupedData:
    return rows.repartition(*_GROUP_KEYS).groupBy(*_GROUP_KEYS)


def _assign_page_groups(pages: DataFrame, pages_per_task: int) -> DataFrame:
    host = lower(regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1)).alias("host")
    large_hosts = (
        pages.groupBy(host)
        .agg(ceil(count("*") / pages_per_task).alias("groups"))
        .where("groups > 1")
    )
    parsed = pages.select(
        "page_id", "url", host, _parse_html_blocks().alias("blocks")
    ).join(store(large_hosts), "host", "left")
    group_columns = alias_columns(
        site=xxhash64("host", array_max("blocks.roles") > PLAIN),
        group=pmod(
            xxhash64("page_id", "url", "blocks.text"), coalesce("groups", lit(1))
        ),
        split=isnotnull("groups"),
    )
    return parsed.select("page_id", "url", "blocks", *group_columns).repartition(
        *_GROUP_KEYS
    )


def _parse_html_blocks() -> Column:
    @arrow_udf(
        "text string, roles array<tinyint>, paths array<int>, parents array<int>, layout long"
    )
    def parse_blocks(pages: pa.Array) -> pa.Array:
        list_fields = {
            "roles": pa.list_(pa.int8()),
            "paths": pa.list_(pa.int32()),
            "parents": pa.list_(pa.int32()),
        }
        columns = (
            list(zip(*extract_blocks(html.as_py()))) or [()] * 5 for html in pages
        )
        rows = [
            ("\n".join(texts), *rest, sum(set(frames)))
            for texts, *rest, frames in columns
        ]
        return pa.array(
            rows, pa.struct({"text": "string", **list_fields, "layout": "int64"})
        )

    return parse_blocks(make_valid_utf8(text_or_empty("html")))


def _to_fingerprint_counts(host_counts: pa.Table) -> pd.Series:
    return pd.Series(
        host_counts["count"].to_numpy(), host_counts["fingerprint"].to_numpy()
    )


class _PageGroup:
    """A group of pages from one host, stored as per-block arrays and as a single token stream.

    Each block's words are enclosed in marker tokens for its path. Short blocks are padded with extra markers, so they
    still form a repeated n-gram when the whole block recurs at the same path. Each page ends with a unique sentinel.
    """

    def __init__(self, rows: pa.Table, config: BoilerplateConfig) -> None:
        self.rows = rows
        self.rule = config
        self.split = rows["split"][0].as_py()
        parsed = rows["blocks"].combine_chunks()
        self.n_blocks = (
            pc.list_value_length(parsed.field("roles")).to_numpy().astype(np.int64)
        )
        self.blocks = pc.split_pattern(
            parsed.field("text").filter(self.n_blocks > 0), "\n"
        ).flatten()
        roles, paths, parents = (
            parsed.field(name).flatten().to_numpy()
            for name in ("roles", "paths", "parents")
        )
        self.pages = np.repeat(np.arange(len(rows)), self.n_blocks)
        self.declared = roles.max(initial=PLAIN) > PLAIN
        self.content = roles == self._per_page(np.maximum, roles, PLAIN)[self.pages]
        # Blocks marked up as content form one body per page; without such markup, each parent element forms one.
        self.bodies = pd.factorize(
            self.pages << 32 | np.where(self.content, 1 + parents * ~self.declared, 0)
        )[0]
        layouts = mix64(~parsed.field("layout").to_numpy().astype(np.uint64)).view(
            np.int64
        )
        self.scopes = np.full(len(rows), _UNSPLIT_HOST_GROUP), layouts

        packed = PackedTexts(self.blocks)
        word_starts, word_ends = packed.runs(NOT_SPACE)
        self.sizes = packed.per_text(word_starts)
        block_hashes = packed.hashes(packed.bounds[:-1], packed.bounds[1:]).view(
            np.int64
        )
        self.contents = self._per_page(np.add, block_hashes * self.content, 0)

        is_last_block = np.diff(self.pages, append=-1) != 0
        block_lengths = np.maximum(self.sizes + 2, config.min_tokens) + is_last_block
        block_ends = np.cumsum(block_lengths)
        self.word_places = np.repeat(
            block_ends - block_lengths + 1, self.sizes
        ) + positions_within_groups(self.sizes)
        self.token_pages = np.repeat(self.pages, block_lengths)
        self.tokens = np.repeat(mix64(~paths.astype(np.uint64)), block_lengths)
        self.tokens[self.word_places] = packed.hashes(word_starts, word_ends)
        self.tokens[block_ends[is_last_block] - 1] = self.pages[is_last_block]
        self.token_pages[block_ends[is_last_block] - 1] = -1

    def members(self) -> pd.DataFrame:
        pairs = (
            pd.DataFrame({"scope": scopes, "content": self.contents})
            for scopes in self.scopes
        )
        return pd.concat(pairs).drop_duplicates()

    def common(self, group_stats: pa.Table) -> pd.DataFrame:
        """Return the n-grams frequent enough in this group to be template candidates, with their page ``count``."""
        hashes, starts = self._substrings
        pages, results = self.token_pages[starts], []
        for scopes, counts in zip(self.scopes, self._pages_here()):
            scope_stats = group_stats.take(
                pd.Index(group_stats["scope"].to_numpy()).get_indexer(scopes)
            )
            template_threshold, group_share = (
                scope_stats[name].to_numpy() for name in ("least", "part")
            )
            is_frequent = 2 * counts >= (template_threshold * group_share)[pages]
            rows = pd.DataFrame({"scope": scopes, "least": template_threshold}).take(
                pages[is_frequent]
            )
            results.append(
                rows.assign(
                    fingerprint=hashes[is_frequent] + scopes[pages[is_frequent]],
                    count=counts[is_frequent],
                )
            )
        return pd.concat(results).drop_duplicates("fingerprint")

    def visits(self, group_stats: pa.Table) -> pd.DataFrame:
        """Return the n-grams that need a host-wide count, with the content hashes they occur under in this group."""
        candidates, shared_contents = (
            pc.list_flatten(group_stats[name]).to_numpy()
            for name in ("wanted", "spread")
        )
        hashes, starts = self._substrings
        pages, results = self.token_pages[starts], []
        for scopes in self.scopes:
            fingerprints = hashes + scopes[pages]
            # Only template text can be removed from pages with article markup.
            is_relevant = (
                pd.Index(fingerprints).isin(candidates)
                | ((scopes == _UNSPLIT_HOST_GROUP) & ~self.declared)[pages]
            )
            results.append(
                pd.DataFrame(
                    {
                        "fingerprint": fingerprints[is_relevant],
                        "content": self.contents[pages[is_relevant]],
                    }
                )
            )
            results.append(
                pd.DataFrame(
                    {"fingerprint": _EVERY_PAGE + scopes, "content": self.contents}
                )
            )
        occurrences = pd.concat(results, ignore_index=True).drop_duplicates()
        # Content unique to this group cannot be double-counted, so pre-aggregate it under the group id.
        content_keys = occurrences["content"].where(
            occurrences["content"].isin(shared_contents), self.rows["group"][0].as_py()
        )
        return (
            occurrences.assign(content=content_keys)
            .value_counts(sort=False)
            .reset_index()
        )

    def leads(self, host_counts: pa.Table) -> pd.DataFrame:
        counts = _to_fingerprint_counts(host_counts)
        templates = self._templates(self._sharing(counts), counts)
        return self._leads(self._in_article(templates[0]), *templates).reset_index()

    def texts(self, host_counts: pa.Table) -> pa.Table:
        is_boilerplate = self._boilerplate(_to_fingerprint_counts(host_counts))
        keep_mask = self.content & ~is_boilerplate
        offsets = np.searchsorted(
            self.pages[keep_mask], np.arange(len(self.rows) + 1)
        ).astype(np.int32)
        text = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.blocks.filter(keep_mask)), "\n"
        )
        n_repeated = np.bincount(self.pages[is_boilerplate], minlength=len(self.rows))
        results = {"text": text, "n_blocks": self.n_blocks, "n_repeated": n_repeated}
        return pa.table(
            {"page_id": self.rows["page_id"], "url": self.rows["url"], **results}
        )

    def _boilerplate(self, host_counts: pd.Series) -> np.ndarray:
        """Return a mask of boilerplate blocks. For a split host, ``host_counts`` holds the counts across all groups."""
        page_counts = self._sharing(host_counts)
        in_host_template, in_layout_template = self._templates(page_counts, host_counts)
        in_article = self._in_article(in_host_template)
        margins = (
            host_counts
            if self.split
            else self._leads(in_article, in_host_template, in_layout_template)
        )
        # Articles that share most of their words are near-duplicates, not instances of a template.
        host_near_duplicates, layout_near_duplicates = (
            margins.loc[_TEMPLATE_LEAD + scopes].to_numpy()[self.pages] > 0
            for scopes in self.scopes
        )
        boilerplate_inside = np.where(
            in_host_template,
            ~host_near_duplicates,
            in_layout_template & ~layout_near_duplicates,
        )
        boilerplate_outside = (
            in_host_template
            if self.declared
            else self._covered(page_counts[0] >= self.rule.min_pages)
        )
        return np.where(in_article, boilerplate_inside, boilerplate_outside)

    @cached_property
    def _substrings(self) -> tuple[np.ndarray, np.ndarray]:
        hashes, starts = windows(self.tokens, self.token_pages, self.rule.min_tokens)
        return hashes.view(np.int64), starts

    def _pages_here(self) -> list[np.ndarray]:
        """Count the distinct pages in this group that contain each n-gram, for both scopes."""
        content_ids = pd.factorize(self.contents)[0][self.token_pages]
        layouts = self.scopes[1].view(np.uint64)

        def count_pages(tokens: np.ndarray) -> np.ndarray:
            return count_pages_per_ngram(tokens, content_ids, self.rule.min_tokens)[
                self._substrings[1]
            ]

        host_scope_counts = count_pages(self.tokens)
        return [
            host_scope_counts,
            (
                count_pages(self.tokens + layouts[self.token_pages])
                if len(set(layouts)) > 1
                else host_scope_counts
            ),
        ]

    def _sharing(self, host_counts: pd.Series) -> np.ndarray:
        """Return the maximum page count among the n-grams containing each word, for both scopes."""
        hashes, starts = self._substrings
        ngram_counts = np.ones((len(self.scopes), len(self.tokens)), np.int64)
        if self.split:
            for counts, scopes in zip(ngram_counts, self.scopes):
                counts[starts] = host_counts.reindex(
                    hashes + scopes[self.token_pages[starts]], fill_value=1
                )
        else:
            ngram_counts[:, starts] = self._pages_here()
        max_counts = ngram_counts.copy()
        for offset in range(1, self.rule.min_tokens):
            np.maximum(
                max_counts[:, offset:],
                ngram_counts[:, :-offset],
                out=max_counts[:, offset:],
            )
        return max_counts[:, self.word_places]

    def _covered(self, repeated_words: np.ndarray) -> np.ndarray:
        word_blocks = np.repeat(np.arange(len(self.sizes)), self.sizes)
        return (
            np.bincount(word_blocks[repeated_words], minlength=len(self.sizes))
            >= self.rule.coverage * self.sizes
        )

    def _templates(
        self, page_counts: np.ndarray, host_counts: pd.Series
    ) -> list[np.ndarray]:
        """Return masks of the blocks in the host template and of those in their layout's template."""
        counts = (
            host_counts
            if self.split
            else (_EVERY_PAGE + self.members()["scope"]).value_counts()
        )
        scope_sizes = np.array(
            [
                counts.reindex(_EVERY_PAGE + scopes, fill_value=1)
                for scopes in self.scopes
            ]
        )
        template_threshold = np.maximum(
            self.rule.template_pages, self.rule.template_share * scope_sizes
        )
        return [
            self._covered(word_mask)
            for word_mask in page_counts
            >= template_threshold[:, np.repeat(self.pages, self.sizes)]
        ]

    def _in_article(self, in_template: np.ndarray) -> np.ndarray:
        body_scores = np.bincount(
            self.bodies, self.content * self.sizes * np.where(in_template, 1e-6, 1)
        )[self.bodies]
        return self.content & (
            body_scores == self._per_page(np.maximum, body_scores, 0)[self.pages]
        )

    def _leads(
        self,
        in_article: np.ndarray,
        in_host_template: np.ndarray,
        in_layout_template: np.ndarray,
    ) -> pd.Series:
        """Return the margin of template over non-template article text: in words per host, in pages per layout.

        A layout may have so few pages that, by word count, one long article outweighs all near-duplicates of another.
        """

        def compute_margin(in_template: np.ndarray) -> np.ndarray:
            return self._per_page(
                np.add, in_article * np.where(in_template, self.sizes, -self.sizes), 0
            )

        margins = np.append(
            compute_margin(in_host_template),
            np.sign(compute_margin(in_host_template | in_layout_template)),
        )
        rows = pd.DataFrame(
            {
                "fingerprint": _TEMPLATE_LEAD + np.concatenate(self.scopes),
                "count": margins,
            }
        )
        return rows.groupby("fingerprint")["count"].sum()

    def _per_page(
        self, reducer: np.ufunc, values: np.ndarray, initial: int
    ) -> np.ndarray:
        results = np.full(len(self.rows), initial, values.dtype)
        reducer.at(results, self.pages, values)
        return results
