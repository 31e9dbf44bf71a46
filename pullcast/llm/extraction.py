"""Extract the main text of web pages by removing boilerplate that a host repeats across its pages.

The token streams of a host's pages are concatenated, a suffix array finds the substrings shared by many pages,
and the blocks covered by those substrings are removed. Content that varies by page, such as ads or user comments,
cannot be detected this way and is removed beforehand if the markup identifies it.

Large hosts are partitioned into shards of bounded size. A substring on 10% of a host's pages is on at least 10% of
the pages of some shard (Savasere et al. 1995). Shards therefore only generate candidates, which are then counted
across the whole host, so the result does not depend on the shard size.

The template of a small site section may appear on only one page per shard, so each shard's suffix array also counts
pages for all of its long substrings. These counts are shuffled as packed runs and aggregated by hash range.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, compress, groupby, pairwise, starmap, zip_longest
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    lower,
    nvl,
    octet_length,
    pmod,
    regexp_extract,
    sequence,
    when,
    xxhash64,
)

from pullcast.llm.arrays import (
    look_up,
    mix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    ranges,
    sizes_of,
    segment_sums,
    iter_text_blocks,
)
from pullcast.llm.count_runs import RUN_SCHEMA, merge_count_runs, encode_count_runs
from pullcast.llm.markup import HEADING_TAGS, Block, extract_blocks, total_text_length
from pullcast.llm.suffix_arrays import find_shared_substrings, count_substrings
from pullcast.llm.tables import materialize_lookup
from pullcast.llm.words import Words, window_hashes

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_PARSED_PAGE_SCHEMA = (
    "page_id bigint, url string, host string, spread bigint, stream string, places array<int>, articles array<int>,"
    " outskirts array<int>, is_declared boolean"
)
# Each hash range receives roughly this many shards' worth of substrings.
_SHARDS_PER_RANGE = 16
# With fewer pages per shard, the support threshold would drop to one page and every substring would be a candidate.
_PAGES_PER_CANDIDATE = 4


@dataclass(frozen=True)
class BoilerplateRules:
    """Thresholds for detecting a host's boilerplate.

    A substring of ``min_tokens`` tokens (words and block delimiters) is boilerplate if it occurs on at least
    ``min_pages`` pages that are not all duplicates and on ``percent`` of the host's pages. A block is removed if such
    substrings cover ``covered_percent`` of its words. Authors quote and repeat themselves, so inside an article a
    substring must occur on ``pervasive_percent`` of the pages, and inside a declared article also on
    ``article_min_pages`` pages. ``shard_bytes`` is the target amount of HTML per shard.

    Outside the article body, a substring of ``long_tokens`` tokens only needs to occur on ``long_min_pages`` distinct
    pages, regardless of percentage. In a declared article, the body consists of the headings and the blocks at the
    same markup location as most of the text, and it does not contribute to these counts.
    """

    min_tokens: int = 5
    min_pages: int = 3
    percent: int = 10
    covered_percent: int = 60
    article_min_pages: int = 5
    pervasive_percent: int = 75
    shard_bytes: int = 2**20
    long_tokens: int = 10
    long_min_pages: int = 10


def extract_main_text(
    pages: DataFrame, rules: BoilerplateRules = BoilerplateRules()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in page order with
    a blank line. Null HTML and pages without main text yield an empty string. A declared article that would lose
    every block is treated as a near-duplicate and kept intact. Pages without a host are not compared with other
    pages. Duplicate rows are preserved, extra columns are ignored, and empty input yields empty output.
    """
    host = regexp_extract(lower(nvl("url", lit(""))), _HOST_PATTERN, 1)
    html_df = pages.select(
        col("page_id").cast("bigint"),
        "url",
        host.alias("host"),
        col("html").alias("text"),
    )
    hosts = materialize_lookup(_find_eligible_hosts(html_df, rules))
    parsed = html_df.withColumn(
        "spread", xxhash64("page_id", "url", "text")
    ).mapInArrow(_parse_pages, _PARSED_PAGE_SCHEMA)
    shard_id = when(col("host") == "", col("spread")).otherwise(
        pmod("spread", nvl("shards", lit(1)))
    )
    sharded = (
        parsed.join(hosts, "host", "left").withColumn("shard", shard_id).drop("spread")
    )

    def replicate_to_shards(per_host: DataFrame) -> DataFrame:
        return per_host.withColumn(
            "shard", explode(sequence(lit(0), col("shards") - 1))
        )

    candidates = sharded.groupBy("host", "shard").applyInArrow(
        lambda shard: _generate_candidates(rules, shard),
        "host string, shards bigint, substring bigint",
    )
    shard_counts = _cogroup_by_shard(
        sharded, replicate_to_shards(candidates.distinct())
    ).applyInArrow(
        lambda shard, substrings: _count_pages_per_substring(rules, shard, substrings),
        "host string, substring bigint, pages bigint, lowest bigint, highest bigint",
    )
    host_counts = shard_counts.groupBy("host", "substring").agg(
        F.sum("pages").alias("pages"),
        (F.min("lowest") != F.max("highest")).alias("pages_differ"),
    )
    is_frequent = (col("pages") >= rules.min_pages) & (
        100 * col("pages") >= rules.percent * col("host_pages")
    )
    frequent = replicate_to_shards(
        host_counts.join(hosts, "host").where(col("pages_differ") & is_frequent)
    )
    boilerplate = frequent.unionByName(
        _find_long_repeats(sharded, rules), allowMissingColumns=True
    )
    return _cogroup_by_shard(sharded, boilerplate).applyInArrow(
        lambda shard, substrings: _remove_boilerplate(rules, shard, substrings),
        "page_id bigint, url string, text string",
    )


def _find_eligible_hosts(html_df: DataFrame, rules: BoilerplateRules) -> DataFrame:
    """Return the page and shard counts of each host with enough pages for boilerplate detection."""
    shards_by_size = ceil(
        F.sum(nvl(octet_length("text"), lit(0)) + octet_length("url"))
        / rules.shard_bytes
    )
    shards_by_pages = ceil(count("*") * rules.percent / (100 * _PAGES_PER_CANDIDATE))
    hosts = html_df.where("host != ''").groupBy("host")
    hosts = hosts.agg(
        count("*").alias("host_pages"),
        least(shards_by_size, shards_by_pages).alias("shards"),
    )
    return hosts.where(col("host_pages") >= rules.min_pages)


def _find_long_repeats(sharded: DataFrame, rules: BoilerplateRules) -> DataFrame:
    """Return each ``long_substring`` found on enough distinct pages of a ``host``, once per ``shard`` containing it."""
    fingerprints = sharded.groupBy("host", "shard").applyInArrow(
        _compute_fingerprints, "host string, shard bigint, print bigint"
    )
    # Duplicates of a page can span shards, so assign each fingerprint to one shard to count it only once.
    assignments = fingerprints.groupBy("host", "print").agg(
        F.min("shard").alias("shard")
    )
    runs = _cogroup_by_shard(sharded, assignments).applyInArrow(
        lambda shard, assigned: _count_long_substrings(rules, shard, assigned),
        f"{RUN_SCHEMA}, host string, shard bigint",
    )
    return runs.groupBy("host", "range").applyInArrow(
        lambda group: _filter_frequent_long_substrings(rules, group),
        "host string, shard bigint, long_substring bigint",
    )


def _cogroup_by_shard(sharded: DataFrame, other: DataFrame) -> PandasCogroupedOps:
    # Both sides share lineage, so re-alias the columns with toDF to avoid ambiguous references.
    return sharded.groupBy("host", "shard").cogroup(
        other.toDF(*other.columns).groupBy("host", "shard")
    )


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse each page into a token stream with one line per block: an opening token, the words and a closing token."""
    hash_counts: Counter[int] = Counter()
    for batch in iter_text_blocks(batches):
        shard_keys, streams, declared_flags = [], [], []
        list_columns: dict[str, list[list[int]]] = {
            "places": [],
            "articles": [],
            "outskirts": [],
        }
        for row_hash, html in zip(
            batch["spread"].to_pylist(), batch["text"].to_pylist()
        ):
            blocks, is_declared = extract_blocks(html or "")
            # Salt duplicate rows with their occurrence number to spread them over shards deterministically across retries.
            hash_counts[row_hash] += 1
            shard_keys.append(row_hash ^ hash_counts[row_hash])
            streams.append(
                "".join(f"<{block.tag} {block.text} >\n" for block in blocks)
            )
            location_ids: dict[int, int] = {}
            list_columns["places"].append(
                [
                    location_ids.setdefault(block.place, len(location_ids))
                    for block in blocks
                ]
            )
            list_columns["articles"].append(
                [] if is_declared else [block.article for block in blocks]
            )
            list_columns["outskirts"].append(
                _outskirts(blocks) if is_declared else list(range(len(blocks)))
            )
            declared_flags.append(is_declared)
        columns = {name: batch[name] for name in ("page_id", "url", "host")} | {
            "spread": shard_keys,
            "stream": streams,
        }
        columns |= {
            name: pa.array(values, pa.list_(pa.int32()))
            for name, values in list_columns.items()
        }
        yield pa.record_batch({**columns, "is_declared": declared_flags})


def _outskirts(blocks: list[Block]) -> list[int]:
    """Return the indices of the blocks of a declared article that are outside its body."""
    chars_by_location: Counter[int] = Counter()
    for block in blocks:
        chars_by_location[block.place] += len(block.text) * (
            block.tag not in HEADING_TAGS
        )
    body_location = max(chars_by_location, key=chars_by_location.get)
    return [
        i
        for i, block in enumerate(blocks)
        if block.place != body_location and block.tag not in HEADING_TAGS
    ]


class _Shard:
    """The tokens of a shard's pages and the hash of every fixed-length substring within a single page."""

    def __init__(self, pages: pa.Table, length: int):
        self.words = Words(pages["stream"].combine_chunks())
        self._outskirts = pages["outskirts"].combine_chunks()
        self.tokens = self.words.hashes()
        self.length = length
        self.starts = ranges(
            self.words.offsets[:-1], np.maximum(self.words.counts - length + 1, 0)
        )
        self.substrings = window_hashes(self.tokens, length)

    def occurrences(self, substrings: pa.ChunkedArray) -> np.ndarray:
        sorted_hashes = np.sort(substrings.to_numpy())
        return self.starts[
            look_up(
                sorted_hashes,
                np.ones(len(sorted_hashes), bool),
                self.substrings[self.starts],
                False,
            )
        ]

    def covered(self, substrings: pa.ChunkedArray) -> np.ndarray:
        """Return a mask of the tokens covered by any of ``substrings``."""
        is_covered = np.zeros(len(self.tokens), bool)
        is_covered[self.occurrences(substrings)[:, None] + np.arange(self.length)] = (
            True
        )
        return is_covered

    def block_offsets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the token offset of each block and the block offset of each page."""
        block_offsets = np.append(
            0, np.flatnonzero(self.words.data[self.words.ends] == ord("\n")) + 1
        )
        return block_offsets, np.searchsorted(block_offsets, self.words.offsets)

    def in_outskirts(self) -> np.ndarray:
        """Return a mask of the tokens outside the body of a declared article."""
        block_offsets, page_offsets = self.block_offsets()
        is_outside = np.zeros(len(block_offsets) - 1, bool)
        is_outside[
            page_offsets[:-1].repeat(sizes_of(self._outskirts))
            + self._outskirts.flatten().to_numpy()
        ] = True
        return is_outside.repeat(np.diff(block_offsets))

    def fingerprints(self) -> np.ndarray:
        """Return a content hash for each page. Duplicate pages have the same hash."""
        positions = ranges(np.zeros_like(self.words.counts), self.words.counts)
        return segment_sums(mix64(self.tokens + positions), self.words.offsets)


def _filter_pages_with_margins(pages: pa.Table) -> pa.Table:
    return pages.filter(
        pc.and_(
            pc.is_valid(pages["shards"]),
            pc.greater(pc.list_value_length(pages["outskirts"]), 0),
        )
    )


def _compute_fingerprints(pages: pa.Table) -> pa.Table:
    pages = _filter_pages_with_margins(pages)
    return pages.select(["host", "shard"]).append_column(
        "print", [_Shard(pages, 1).fingerprints()]
    )


def _count_long_substrings(
    rules: BoilerplateRules, pages: pa.Table, assigned: pa.Table
) -> pa.Table:
    """Return packed runs of all long substrings outside article bodies, with their counts over ``assigned`` pages."""
    if not (pages := _filter_pages_with_margins(pages)):
        return pa.table({})
    shard = _Shard(pages, rules.long_tokens)
    fingerprints, first_indices = np.unique(shard.fingerprints(), return_index=True)
    is_assigned = np.isin(
        np.arange(len(pages)),
        first_indices[np.isin(fingerprints, assigned["print"].to_numpy())],
    )

    def count_in_pages(page_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        token_mask = shard.in_outskirts() & page_mask.repeat(shard.words.counts)
        tokens = shard.tokens[token_mask]
        offsets = sizes_to_offsets(segment_sums(token_mask, shard.words.offsets))
        starts, page_counts = count_substrings(tokens, offsets, rules.long_tokens)
        return window_hashes(tokens, rules.long_tokens)[starts], page_counts

    (assigned_keys, page_counts), (duplicate_keys, _) = count_in_pages(
        is_assigned
    ), count_in_pages(~is_assigned)
    keys = np.union1d(assigned_keys, duplicate_keys)
    counts = np.zeros((len(keys), 1), np.int64)
    counts[np.searchsorted(keys, assigned_keys), 0] = page_counts
    runs = encode_count_runs(
        keys, counts, -(-pages["shards"][0].as_py() // _SHARDS_PER_RANGE)
    )
    source_shard = pages.select(["host", "shard"]).take(np.zeros(len(runs), np.int64))
    return runs.append_column("host", source_shard["host"]).append_column(
        "shard", source_shard["shard"]
    )


def _filter_frequent_long_substrings(
    rules: BoilerplateRules, runs: pa.Table
) -> pa.Table:
    keys, page_counts, offsets = merge_count_runs(runs, 1)
    is_frequent = page_counts[:, 0] >= rules.long_min_pages
    source_shards = runs.select(["host", "shard"]).take(
        offsets_to_segment_ids(offsets)[is_frequent]
    )
    return source_shards.append_column("long_substring", [keys[is_frequent]])


def _generate_candidates(rules: BoilerplateRules, pages: pa.Table) -> pa.Table:
    hashes = np.zeros(0, np.int64)
    if num_shards := pages["shards"][0].as_py():
        shard = _Shard(pages, rules.min_tokens)
        min_support = max(
            -(-len(pages) * rules.percent // 100),
            rules.min_pages if num_shards == 1 else 1,
        )
        hashes = shard.substrings[
            find_shared_substrings(
                shard.tokens, shard.words.offsets, rules.min_tokens, min_support
            )
        ]
    return (
        pages.select(["host", "shards"])
        .take(np.zeros(len(hashes), np.int64))
        .append_column("substring", [hashes])
    )


def _count_pages_per_substring(
    rules: BoilerplateRules, pages: pa.Table, candidates: pa.Table
) -> pa.Table:
    """Return each candidate's page count and min and max page fingerprint, which are equal if all are duplicates."""
    shard = _Shard(pages, rules.min_tokens)
    fingerprints = shard.fingerprints()
    starts = shard.occurrences(candidates["substring"])
    page_indices = offsets_to_segment_ids(shard.words.offsets)[starts]
    occurrences = pa.table(
        {
            "substring": shard.substrings[starts],
            "page": page_indices,
            "print": fingerprints[page_indices],
        }
    )
    counts = occurrences.group_by("substring", use_threads=False).aggregate(
        [("page", "count_distinct"), ("print", "min"), ("print", "max")]
    )
    host = pages["host"].take(np.zeros(len(counts), np.int64))
    return pa.table(
        [host, *counts.columns], ["host", "substring", "pages", "lowest", "highest"]
    )


def _remove_boilerplate(
    rules: BoilerplateRules, pages: pa.Table, boilerplate: pa.Table
) -> pa.Table:
    shard = _Shard(pages, rules.min_tokens)
    block_offsets, page_offsets = shard.block_offsets()

    long_repeats = boilerplate["long_substring"].drop_null()
    boilerplate = boilerplate.filter(pc.is_valid(boilerplate["substring"]))
    in_long_repeat = len(long_repeats) > 0 and _Shard(pages, rules.long_tokens).covered(
        long_repeats
    )

    def compute_keep_mask(
        is_boilerplate: np.ndarray, also_covered: np.ndarray | bool = False
    ) -> list[bool]:
        covered = (
            shard.covered(boilerplate["substring"].filter(is_boilerplate))
            | also_covered
        )
        covered[block_offsets[:-1]] = covered[block_offsets[1:] - 1] = False
        return (
            100 * segment_sums(covered, block_offsets)
            < rules.covered_percent * (np.diff(block_offsets) - 2)
        ).tolist()

    page_counts = boilerplate["pages"].to_numpy()
    is_pervasive = (
        100 * page_counts
        >= rules.pervasive_percent * boilerplate["host_pages"].to_numpy()
    )
    unique = compute_keep_mask(page_counts > 0, in_long_repeat)
    infrequent = compute_keep_mask(page_counts > 0)
    non_pervasive = compute_keep_mask(is_pervasive)
    keep_in_article = compute_keep_mask(
        is_pervasive & (page_counts >= rules.article_min_pages)
    )
    not_long_repeat = compute_keep_mask(page_counts < 0, in_long_repeat)
    texts = []
    for page, page_slice in zip(
        pages.to_pylist(), starmap(slice, pairwise(page_offsets))
    ):
        lines = [
            line[1:].removesuffix(" >").split(" ", 1)
            for line in page["stream"].split("\n")[:-1]
        ]
        blocks = [
            Block(*line, *location)
            for line, *location in zip_longest(lines, page["places"], page["articles"])
        ]
        if page["is_declared"]:
            keep_mask = keep_in_article[page_slice]
            for i in page["outskirts"]:
                keep_mask[i] &= not_long_repeat[page_slice.start + i]
            main_blocks = list(compress(blocks, keep_mask)) or blocks
        else:
            main_blocks = _select_body_blocks(
                blocks,
                unique[page_slice],
                infrequent[page_slice],
                non_pervasive[page_slice],
            )
        texts.append("\n\n".join(block.text for block in main_blocks))
    return pages.select(["page_id", "url"]).append_column(
        "text", pa.array(texts, pa.string())
    )


def _select_body_blocks(
    blocks: list[Block],
    unique: list[bool],
    infrequent: list[bool],
    non_pervasive: list[bool],
) -> list[Block]:
    """Select the runs of unique blocks from the headline to the end of the body, for a page with no declared article.

    The body consists of all blocks at the same markup location as the longest span of unique text, and only pervasive
    blocks are removed from it. Runs separated from the body by boilerplate, such as comments below their heading, are
    excluded. A page with no unique blocks is treated as a near-duplicate and falls back to its ``infrequent`` blocks.

    If the body is inside article elements, only those elements and the headline are considered. Otherwise, article
    elements are treated as teasers or comments.
    """
    if not any(non_pervasive):
        return []
    unique = unique if any(unique) else infrequent
    spans = groupby(range(len(blocks)), lambda i: (blocks[i].place, blocks[i].article))

    def score_span(span: list[int]) -> list[int]:
        return [
            total_text_length(blocks[i] for i in span if mask[i])
            for mask in (unique, non_pervasive)
        ]

    anchor_block = blocks[
        max((list(indices) for _, indices in spans), key=score_span)[0]
    ]
    body_location = anchor_block.place
    flagged_blocks = [
        (block, (non_pervasive if block.place == body_location else unique)[i])
        for i, block in enumerate(blocks)
        if bool(block.article) == bool(anchor_block.article)
        or (block.tag, block.article) == ("h1", 0)
    ]
    runs = [
        [block for block, _ in run]
        for is_kept, run in groupby(flagged_blocks, itemgetter(1))
        if is_kept
    ]
    body_indices = [
        i
        for i, run in enumerate(runs)
        if any(block.place == body_location for block in run)
    ]
    headline_index = next(
        (i for i, run in enumerate(runs) if any(block.tag == "h1" for block in run)), 0
    )
    return list(
        chain(*runs[min(headline_index, body_indices[0]) : body_indices[-1] + 1])
    )
