"""Detect benchmark items in documents, even with changed numbers, names or units, using only DataFrame functions.

Both sides are normalized to templates, in which numbers, names and units are typed slots, then joined on hashed token
windows. Aligned windows form a run, and a run counts only if it fills its slots consistently: a value repeated in the
item maps to a value repeated in the document, and distinct values stay distinct.

Many items and many documents may share an instruction or a whole template. To avoid a many-to-many join, these common
windows are looked up only for candidate pairs found through a rarer window, and are joined directly only for one
representative of each group of items that they would match identically. If the representative's matched windows cover
enough of another item in its group, that item is also paired with the document, so no match is lost.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    flatten,
    get,
    least,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from pullcast.llm.tables import (
    DOCUMENT_KEY,
    digest,
    materialize_lookup,
    materialize,
    anti_join_documents,
)
from pullcast.operators.joins import null_safe_join, broadcast_if_small

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()
# Units of length, mass, volume, time, money and proportion. UNIT_NAMES are also matched with a plural "s".
UNIT_NAMES = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile milligram gram kilogram
    ounce pound ton milliliter liter millilitre litre cup pint gallon second minute hour day week month year cent
    dollar euro degree
""".split()
OTHER_UNITS = "inch inches foot feet mm cm km ft mph mg kg oz lb lbs ml percent % ° $ € £ ¥".split()

# Templates encode slots as these type codes and all other words as their hashes.
NUMBER, UNIT, NAME = 1, 2, 3

_ITEM_KEY = ("item_id", "variant")

# A token is a sequence of letters, a number, a unit symbol, or a single character of a script written without spaces.
_CJK_RANGES = r"\x{3040}-\x{30ff}\x{4e00}-\x{9fff}"
_TOKEN_PATTERN = rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]++|\p{{N}}++(?:[.,]\p{{N}}++)*+|[%°$€£¥{_CJK_RANGES}]"


@dataclass(frozen=True)
class MatchRules:
    """Thresholds that determine whether a document contains a benchmark item.

    Runs are built from windows of ``window`` tokens, and a shorter item is a single window. A window with fewer than
    ``min_template_tokens`` tokens, or fewer than ``min_plain_words`` non-slot words, is too generic as a template and
    must match verbatim. Runs need a slot consistency of at least ``min_consistency``, and together must cover
    ``min_coverage`` of the item or ``enough_tokens`` of its tokens. Items shorter than ``min_item_tokens`` would match
    everywhere by chance, so they are skipped. Use ``find_unsearchable_items`` to list them.

    A window is common if it occurs in more than ``rare_templates`` templates (each item produces two). This threshold
    does not affect which documents are contaminated, or their best coverage.
    """

    window: int = 8
    min_item_tokens: int = 3
    min_template_tokens: int = 5
    min_plain_words: int = 3
    min_consistency: float = 0.8
    min_coverage: float = 0.6
    enough_tokens: int = 20
    rare_templates: int = 16


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) that the document contains.

    The columns are ``doc_id``, ``digest``, ``item_id``, ``coverage`` (the fraction of the item's tokens that
    matched), ``slot_consistency`` (1 if slot values map one-to-one) and ``reparameterised`` (whether any value in
    the longest run differs). Matching ignores punctuation and whitespace, and also finds all-uppercase and
    all-lowercase copies. Null and empty texts match nothing. Duplicate rows on either side count once.
    """
    return _find_matches(docs, benchmark, rules, every_item=True)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match (or nulls) for each row of ``docs``.

    The best match has the highest coverage, with ties broken by highest item id. Other columns of ``docs`` are
    ignored. Empty ``docs`` gives empty output, and an empty benchmark flags no documents.
    """
    best_match = F.max(
        struct("coverage", "item_id", "slot_consistency", "reparameterised")
    ).alias("best")
    matches = (
        find_benchmark_items(docs, benchmark, rules)
        .groupBy(*DOCUMENT_KEY)
        .agg(count("*").alias("n"), best_match)
    )
    flagged = null_safe_join(
        docs.select("doc_id", digest()),
        materialize_lookup(matches),
        DOCUMENT_KEY,
        "left",
    )
    n_items = coalesce("n", lit(0))
    return flagged.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "best.*",
    )


def filter_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop the rows that contain a benchmark item, preserving all columns."""
    return anti_join_documents(
        docs,
        _find_matches(docs, benchmark, rules, every_item=False).select(*DOCUMENT_KEY),
    )


def find_unsearchable_items(
    benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return ``item_id``, ``text`` and ``item_tokens`` for the distinct items that are too short to search for."""
    token_count = regexp_count(coalesce("text", lit("")), lit(_TOKEN_PATTERN)).alias(
        "item_tokens"
    )
    return (
        benchmark.select("item_id", "text", token_count)
        .filter(col("item_tokens") < rules.min_item_tokens)
        .distinct()
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules, every_item: bool
) -> DataFrame:
    """Match documents to items. Without ``every_item``, a representative replaces its group, which suffices for filtering."""
    item_windows = materialize(_build_item_windows(benchmark, rules))
    widths = [row.width for row in item_windows.select("width").distinct().collect()]
    hits = _find_window_hits(
        _build_document_windows(docs, widths, rules), item_windows, rules, every_item
    )
    matches = _filter_by_coverage(
        _count_covered_tokens(hits, (*DOCUMENT_KEY, *_ITEM_KEY, "item_tokens"), rules),
        rules,
    )
    best_match = F.max(struct("coverage", "slot_consistency", "reparameterised")).alias(
        "best"
    )
    return (
        matches.groupBy(*DOCUMENT_KEY, "item_id")
        .agg(best_match)
        .select(*DOCUMENT_KEY, "item_id", "best.*")
    )


def _count_covered_tokens(
    hits: DataFrame, group_cols: Sequence[str], rules: MatchRules
) -> DataFrame:
    """Count the item ``tokens`` covered by consistent runs, grouped by ``group_cols``."""
    runs = _merge_hits_into_runs(hits, group_cols).filter(
        col("consistency") >= rules.min_consistency
    )
    return runs.groupBy(*group_cols).agg(
        size(array_distinct(flatten(collect_set("places")))).alias("tokens"),
        F.min("consistency").alias("slot_consistency"),
        max_by("changed", struct(size("places"), "changed")).alias("reparameterised"),
    )


def _with_template(df: DataFrame, has_names: Column) -> DataFrame:
    """Replace ``text`` with its lowercased ``words`` and its ``template``. Capitalised words are treated as names."""
    units = [*UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES), *OTHER_UNITS]

    def encode_token(token: Column, word: Column) -> Column:
        return (
            when(((word >= "0") & (word < ":")) | word.isin(NUMBER_WORDS), NUMBER)
            .when(word.isin(units), UNIT)
            .when(has_names & (token != word) & token.rlike(r"^\p{Lu}\p{Ll}"), NAME)
            .otherwise(xxhash64(word))
        )

    tokenized = df.withColumn(
        "tokens", regexp_extract_all(coalesce("text", lit("")), lit(_TOKEN_PATTERN), 0)
    )
    lowercased = tokenized.withColumn(
        "words", transform("tokens", lambda token: lower(token))
    )
    return lowercased.withColumn(
        "template", zip_with("tokens", "words", encode_token)
    ).drop("text", "tokens")


def _build_windows(templates: DataFrame, rules: MatchRules) -> DataFrame:
    """Return one row per sliding window of ``width`` tokens, with its ``start``, ``words``, ``template`` and join ``key``."""
    start, width = col("start"), col("width")
    last_start = size("template") - width
    windows = templates.withColumn(
        "start", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )
    words, template = (
        F.slice(name, start + 1, width) for name in ("words", "template")
    )
    is_plain = [
        (width > offset) & ~get("template", start + offset).between(NUMBER, NAME)
        for offset in range(rules.window)
    ]
    has_enough_plain_words = (
        sum(flag.cast("int") for flag in is_plain) >= rules.min_plain_words
    )
    join_key = when(
        has_enough_plain_words & (width >= rules.min_template_tokens),
        xxhash64(template),
    ).otherwise(xxhash64(words))
    return windows.withColumns({"key": join_key, "words": words, "template": template})


def _build_item_windows(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Build the item windows. Each item gets a second template without name slots, to match case-normalized copies."""
    items = (
        benchmark.select("item_id", "text")
        .distinct()
        .withColumn("has_names", explode(lit([True, False])))
    )
    items = _with_template(
        items.withColumn("variant", xxhash64("text", "has_names")), col("has_names")
    )
    items = items.withColumns(
        {"item_tokens": size("words"), "width": least(size("words"), lit(rules.window))}
    )
    windows = _build_windows(
        items.filter(col("item_tokens") >= rules.min_item_tokens), rules
    )
    return windows.withColumnsRenamed(
        {"start": "item_start", "words": "item_words"}
    ).drop("has_names")


def _build_document_windows(
    docs: DataFrame, widths: Sequence[int], rules: MatchRules
) -> DataFrame:
    templates = _with_template(docs.select("doc_id", digest(), "text"), lit(True))
    windows = _build_windows(
        templates.withColumn("width", explode(lit(widths).cast("array<int>"))), rules
    )
    return windows.select(*DOCUMENT_KEY, "start", "words", "key")


def _find_window_hits(
    document_windows: DataFrame,
    item_windows: DataFrame,
    rules: MatchRules,
    every_item: bool,
) -> DataFrame:
    """Return all matching windows for document-item pairs that share a rare window or enough common windows."""
    key_counts = (
        item_windows.select("key", *_ITEM_KEY).distinct().groupBy("key").count()
    )
    common_keys = key_counts.filter(col("count") > rules.rare_templates).select("key")
    if common_keys.isEmpty():
        return document_windows.join(broadcast_if_small(item_windows), "key")

    common_keys = materialize_lookup(common_keys)
    rare_windows, common_windows = (
        item_windows.join(common_keys, "key", how) for how in ("left_anti", "left_semi")
    )
    members = materialize(_group_items_by_outline(common_windows, rules))
    representatives = members.filter("stands_in").select(*_ITEM_KEY, "outline")

    matched_windows = materialize(
        document_windows.join(
            materialize_lookup(key_counts.select("key")), "key", "left_semi"
        )
    )
    outline_hits = matched_windows.join(
        materialize_lookup(null_safe_join(common_windows, representatives, _ITEM_KEY)),
        "key",
    )
    outline_coverage = _count_covered_tokens(
        outline_hits, (*DOCUMENT_KEY, "outline"), rules
    )
    candidate_items = broadcast_if_small(
        members if every_item else members.filter("stands_in")
    )
    rare_hits = matched_windows.join(materialize_lookup(rare_windows), "key")
    pair_key = (*DOCUMENT_KEY, *_ITEM_KEY)
    candidate_pairs = rare_hits.select(*pair_key).union(
        _filter_by_coverage(
            outline_coverage.join(candidate_items, "outline"), rules
        ).select(*pair_key)
    )
    candidate_windows = null_safe_join(
        candidate_pairs.distinct(), materialize_lookup(common_windows), _ITEM_KEY
    )
    return rare_hits.unionByName(
        null_safe_join(candidate_windows, matched_windows, (*DOCUMENT_KEY, "key"))
    )


def _group_items_by_outline(common_windows: DataFrame, rules: MatchRules) -> DataFrame:
    """Compute the ``outline`` of each item that could meet the coverage threshold on its common windows alone.

    An outline is a fingerprint of the common windows, their relative positions, and which slots repeat a value. These
    fully determine the runs that the windows form in a document, so the shortest item with an outline matches whenever
    any other would. That item is the group's representative, flagged by ``stands_in``.
    """
    tokens = common_windows.select("*", posexplode("item_words").alias("step", "word"))
    first_start = F.min("item_start").over(Window.partitionBy(*_ITEM_KEY))
    tokens = tokens.withColumn("place", col("item_start") + col("step") - first_start)
    tokens = tokens.withColumn(
        "first_use", F.min("place").over(Window.partitionBy(*_ITEM_KEY, "word"))
    )
    outlines = tokens.groupBy(*_ITEM_KEY, "item_tokens").agg(
        bit_xor(xxhash64("key", "template", "place", "step", "first_use")).alias(
            "outline"
        ),
        count_distinct("place").alias("tokens"),
    )
    members = _filter_by_coverage(outlines, rules).select(
        "outline", *_ITEM_KEY, "item_tokens"
    )
    sort_key = struct("item_tokens", *_ITEM_KEY)
    members = null_safe_join(
        members,
        members.groupBy("outline").agg(F.min(sort_key).alias("shortest")),
        ["outline"],
    )
    return members.withColumn("stands_in", sort_key == col("shortest")).drop("shortest")


def _filter_by_coverage(matches: DataFrame, rules: MatchRules) -> DataFrame:
    """Add ``coverage`` (``tokens / item_tokens``) and keep the matches that meet the coverage or token count threshold."""
    matches = matches.withColumn("coverage", col("tokens") / col("item_tokens"))
    return matches.filter(
        (col("coverage") >= rules.min_coverage) | (col("tokens") >= rules.enough_tokens)
    )


def _merge_hits_into_runs(hits: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge hits with the same document-to-item offset into runs, and compute each run's slot consistency."""
    tokens = hits.select(
        *group_cols,
        "item_start",
        (col("start") - col("item_start")).alias("shift"),
        posexplode(arrays_zip("template", "item_words", "words")).alias(
            "step", "token"
        ),
    )
    item_word = col("token.item_words")
    doc_word = col("token.words")

    def count_distinct_slot_values(value: Column) -> Column:
        return size(
            collect_set(when(col("token.template").between(NUMBER, NAME), value))
        )

    consistency = try_divide(
        least(
            count_distinct_slot_values(item_word), count_distinct_slot_values(doc_word)
        ),
        count_distinct_slot_values(array(item_word, doc_word)),
    )
    return tokens.groupBy(*group_cols, "shift").agg(
        collect_set(col("item_start") + col("step")).alias("places"),
        coalesce(consistency, lit(1.0)).alias("consistency"),
        F.max(item_word != doc_word).alias("changed"),
    )
