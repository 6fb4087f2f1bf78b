"""Detect document passages that match a benchmark item, using built-in Spark functions.

1. Compute a SimHash fingerprint for every document *window* with as many word shingles as some
   item. Only *hits*, the shingles that occur in the benchmark, contribute to it. Windows whose hit
   coverage is too low to reach the threshold with any item are pruned. A Bloom filter does most of
   the pruning during the scan, so clean text is read once and never shuffled.
2. Use multi-index hashing (Norouzi et al., 2012) to find every item of the window's size whose
   fingerprint is within ``radius`` bits. One of m blocks must differ in at most radius / m bits,
   so the index stores all such variants of each item's blocks.
3. Verify candidates by the weighted Jaccard similarity of their shingles. A shingle's weight is the
   number of words it adds to the previous one, so a changed word costs one word rather than all
   five shingles that contain it. Repeated shingles are capped at their frequency in the item.

Text shorter than the shingle width forms a single shingle. An item like "Yes" therefore matches a
document consisting of only that word, not every document that contains it.

Words are lowercase alphanumeric tokens, so formatting and punctuation do not affect matching. In
scripts without spaces, each character is a word.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    broadcast,
    explode,
    expr,
    lit,
)

from corate.functions.structure import evaluate_once
from corate.llm.bloom import bloom_filter_rows
from corate.llm.corpus import DOC_KEY, with_doc_key, tokenize_words, exclude_documents
from corate.llm.hamming import bit_blocks
from corate.operators.skew import lookup_join, choose_task_count, tiled_join
from corate.settings import Setting
from corate.storage import materialize

# Maximum row count for broadcasting the multi-index. Each row has five numeric columns.
INDEX_BROADCAST_ROWS = Setting("spark.corate.llm.indexBroadcastRows", 1_000_000)

# Each 64-bit sum (lane) packs the vote counts of two fingerprint bits, one per 32-bit half.
_LANES = range(32)
_LANE_ONES = f"{1 + (1 << 32)}L"

# Documents are split into overlapping passages; the stride is the number of window starts in each.
_MIN_PASSAGE_STRIDE = 512
_PASSAGE_KEY = [*DOC_KEY, "passage"]


@dataclass(frozen=True)
class MatchSettings:
    """Parameters for matching documents against benchmark items.

    Exact copies are always found. Edited copies must also fall within the Hamming ``radius``.
    Changing one word flips 8 fingerprint bits on average in a 40-word text, and 15 in a 15-word
    text. A larger radius improves recall on short items but makes the index less selective.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 17
    n_blocks: int = 6

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.n_blocks, self.radius + 1) < 1:
            raise ValueError(
                "shingle_words and n_blocks must be positive, and radius not negative"
            )
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the best window for each matching pair of document and benchmark item.

    Output columns are ``DOC_KEY``, doc_id, item_id, similarity and first_word.

    ``benchmark`` must have ``item_id`` and ``text``. Word positions are zero-based, and ties go to
    the earliest window. A document shorter than an item is compared as a whole. Texts are searched
    in full regardless of length. Null text, text without words and empty tables produce no matches.
    Null ids are passed through, duplicate rows are reported once, and other columns are ignored.
    """
    items = materialize(_fingerprint_items(benchmark, settings))
    # Safe to collect: n distinct sizes require at least n^2 / 2 words, so there are few of them.
    item_sizes = sorted(
        size for (size,) in items.select("size").distinct().collect()
    ) or [1]
    passages = materialize(_find_candidate_passages(docs, items, item_sizes, settings))
    candidates = _join_within_radius(
        _find_candidate_windows(passages, item_sizes, settings), items, settings
    )
    candidate_hits = materialize(
        candidates.join(passages, _PASSAGE_KEY).selectExpr(
            *DOC_KEY,
            "doc_id",
            "item",
            "doc_size",
            "hits[start].position AS first_word",
            "slice(hits, start + 1, n_hits) AS hits",
        )
    )
    n_occurrences = "size(hits) - size(array_remove(hits.shingle, r.shingle))"
    n_shared = (
        "aggregate(repeats, bigint(size(array_distinct(hits.shingle))), "
        f"(total, r) -> total + greatest(least(r.weight, {n_occurrences}) - 1, 0))"
    )
    scored = (
        lookup_join(candidate_hits, items, ["item"])
        .select(
            "*", evaluate_once({"others": array_except("hits.shingle", "shingles")})
        )
        .withColumn(
            "hits", expr("filter(hits, hit -> NOT array_contains(others, hit.shingle))")
        )
        .withColumn(
            "common",
            expr(
                f"try_divide({_covered_words_sql(settings)} * {n_shared}, size(hits))"
            ),
        )
        .withColumn(
            "similarity", expr(_similarity_sql("coalesce(common, 0)", "size", settings))
        )
    )
    return (
        scored.groupBy(*DOC_KEY, "doc_id", "item_id")
        .agg(
            expr("max(similarity) AS similarity"),
            expr("min(struct(-similarity, first_word)).first_word AS first_word"),
        )
        .where(f"similarity >= {settings.threshold}D")
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Summarize benchmark contamination for each row of ``docs``.

    Output columns are doc_id, contaminated, n_items, item_id, similarity, first_word and
    n_short_items.

    ``item_id``, ``similarity`` and ``first_word`` describe the best match from
    ``find_benchmark_matches``, with ties broken by lowest item id. Clean documents have similarity
    0 and null ``item_id`` and ``first_word``. ``n_short_items`` counts the items shorter than one
    shingle that occur anywhere in the document, which alone does not prove contamination.
    """
    match_summary = (
        find_benchmark_matches(docs, benchmark, settings)
        .groupBy(*DOC_KEY)
        .agg(
            expr("count(*) AS n_items"),
            expr("min(struct(-similarity, item_id, similarity, first_word)) AS best"),
        )
    )
    return (
        _with_short_item_count(with_doc_key(docs), benchmark, settings)
        .join(match_summary, DOC_KEY, "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "best.item_id",
            "coalesce(best.similarity, 0) AS similarity",
            "best.first_word",
            "n_short_items",
        )
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the rows of ``docs`` that have no match in ``find_benchmark_matches``."""
    return exclude_documents(
        docs,
        materialize(find_benchmark_matches(docs, benchmark, settings).select(*DOC_KEY)),
    )


def _explode_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return one row per ``position``, with its ``shingle`` hash and shingle count ``doc_size``."""
    words = ", ".join(f"get(words, position + {offset})" for offset in range(width))
    positions = "IF(size(words) > 0, sequence(0, doc_size - 1), NULL)"
    return (
        texts.withColumn("words", tokenize_words("text"))
        .withColumn("doc_size", expr(f"greatest(array_size(words) - {width - 1}, 1)"))
        .withColumn("position", expr(f"explode({positions})"))
        .withColumn("shingle", expr(f"xxhash64({words})"))
        .drop("text", "words")
    )


def _with_short_item_count(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Add ``n_short_items``. This requires an extra scan if the benchmark has short items."""
    short_items = materialize(
        benchmark.select("item_id", tokenize_words("text").alias("phrase"))
        .where(f"array_size(phrase) BETWEEN 1 AND {settings.shingle_words - 1}")
        .distinct()
    )
    widths = [
        width for (width,) in short_items.select(F.size("phrase")).distinct().collect()
    ]
    if not widths:
        return docs.selectExpr("*", "0L AS n_short_items")
    phrases = (
        docs.withColumn("words", tokenize_words("text"))
        .withColumn("width", explode(lit(widths)))
        .withColumn(
            "position", expr("explode(sequence(0, greatest(size(words) - width, 0)))")
        )
        .selectExpr(*DOC_KEY, "slice(words, position + 1, width) AS phrase")
    )
    phrases = materialize(
        bloom_filter_rows(phrases, short_items, "xxhash64(phrase)").distinct()
    )
    join_sides = phrases, short_items.groupBy("phrase").count()
    join_sides = (
        side.withColumn("phrase", array_join("phrase", " ")) for side in join_sides
    )
    matches = lookup_join(*join_sides, ["phrase"])
    counts = matches.groupBy(*DOC_KEY).agg(F.sum("count").alias("n_short_items"))
    return docs.join(counts, DOC_KEY, "left").fillna(0, ["n_short_items"])


def _bit_votes_sql(weight: str = "1", over: str = "") -> str:
    """Build a SQL aggregate that sums, for each bit, the weights of shingles with that bit set."""
    sums = (
        f"sum({weight} * (shiftright(shingle, {lane}) & {_LANE_ONES})) {over} AS lane{lane}"
        for lane in _LANES
    )
    return f"struct({', '.join(sums)})"


def _fingerprint_sql(votes: list[str], total: str) -> str:
    """Build SQL for a SimHash that sets each bit with more than half of the ``total`` votes.

    Each counter is biased so that a majority carries into its bit 30.
    """
    bias = f"({(1 << 30) - 1} - shiftright({total}, 1)) * {_LANE_ONES}"
    return " | ".join(
        f"shiftleft(shiftright({votes[lane]} + {bias}, 30) & {_LANE_ONES}, {lane})"
        for lane in _LANES
    )


def _fingerprint_items(benchmark: DataFrame, settings: MatchSettings) -> DataFrame:
    """Return (item, item_id, size, shingles, repeats, item_print) for each benchmark item.

    ``item_print`` is the SimHash fingerprint, and ``repeats`` lists shingles with weight above 1.
    """
    texts = benchmark.selectExpr(
        "xxhash64(item_id, text) AS item", "item_id", "text"
    ).distinct()
    fingerprint = _fingerprint_sql([f"votes.lane{lane}" for lane in _LANES], "size")
    return (
        _explode_shingles(texts, settings.shingle_words)
        .groupBy("item", "item_id", "shingle")
        .agg(expr("count(*) AS weight"))
        .groupBy("item", "item_id")
        .agg(
            expr("int(sum(weight)) AS size"),
            expr("collect_list(shingle) AS shingles"),
            expr(
                "collect_list(IF(weight > 1, struct(shingle, weight), NULL)) AS repeats"
            ),
            expr(f"{_bit_votes_sql('weight')} AS votes"),
        )
        .selectExpr("* EXCEPT (votes)", f"{fingerprint} AS item_print")
    )


def _hit_weight_sql(index: str, settings: MatchSettings) -> str:
    """Build SQL for the weight of ``hits[index]``."""
    return f"least(hits[{index}].position - get(hits, {index} - 1).position, {settings.shingle_words})"


def _covered_words_sql(settings: MatchSettings) -> str:
    """Build SQL for the total weight of ``hits``, which is the number of words they cover."""
    weights = f"transform(hits, (hit, n) -> {_hit_weight_sql('n', settings)})"
    return f"aggregate({weights}, 0, (total, weight) -> total + weight)"


def _similarity_sql(n_words: str, size: str, settings: MatchSettings) -> str:
    """Build SQL for the similarity of a window and a ``size``-shingle item sharing ``n_words``."""
    overlap = settings.shingle_words - 1
    intersection = f"least({n_words}, {size} + {overlap})"
    return f"{intersection} / ({size} + least({size}, doc_size) + {2 * overlap} - {intersection})"


def _could_match_sql(n_words: str, size: str, settings: MatchSettings) -> str:
    """Build a SQL predicate that checks a window's similarity upper bound against the threshold.

    The bound assumes that an item of this size contains all of the window's hits.
    """
    return f"{_similarity_sql(n_words, size, settings)} >= {settings.threshold}D"


def _passage_stride(item_sizes: list[int]) -> int:
    return max(_MIN_PASSAGE_STRIDE, item_sizes[-1])


def _find_candidate_passages(
    docs: DataFrame, items: DataFrame, item_sizes: list[int], settings: MatchSettings
) -> DataFrame:
    """Return the passages with enough ``hits`` to possibly match an item.

    ``hits`` lists (position, shingle) for each shingle that occurs in the benchmark. An exact
    lookup removes Bloom filter false positives, so the filter's load never affects a fingerprint.
    """

    def group_and_prune(hits: DataFrame) -> DataFrame:
        passages = hits.groupBy(*_PASSAGE_KEY, "doc_id", "doc_size")
        passage_hits = passages.agg(
            expr("sort_array(collect_set(struct(position, shingle))) AS hits")
        )
        return passage_hits.where(
            _could_match_sql(_covered_words_sql(settings), str(item_sizes[0]), settings)
        )

    stride = _passage_stride(item_sizes)
    earliest_start = f"greatest(position - {item_sizes[-1] - 1}, 0)"
    passage_ids = expr(
        f"explode(sequence({earliest_start} DIV {stride}, position DIV {stride}))"
    )
    item_shingles = materialize(
        items.selectExpr("explode(shingles) AS shingle").distinct()
    )
    prefiltered = bloom_filter_rows(
        _explode_shingles(with_doc_key(docs), settings.shingle_words),
        item_shingles,
        "shingle",
    )
    candidates = materialize(
        group_and_prune(prefiltered.withColumn("passage", passage_ids))
    )
    hits = candidates.selectExpr("* EXCEPT (hits)", "inline(hits)")
    return group_and_prune(lookup_join(hits, item_shingles, ["shingle"], "left_semi"))


def _find_candidate_windows(
    passages: DataFrame, item_sizes: list[int], settings: MatchSettings
) -> DataFrame:
    """Return (passage key, start, n_hits, size, fingerprint) for windows that could match an item.

    Only windows that start on a hit are considered, since sliding right to the first hit loses
    none. A window's votes and word coverage are differences of prefix sums. ``seen`` holds the
    cumulative hit count at each position.
    """
    running_window = f"OVER (PARTITION BY {', '.join(_PASSAGE_KEY)} ORDER BY position ROWS UNBOUNDED PRECEDING)"
    zero_votes = f"struct({', '.join(f'0L AS lane{lane}' for lane in _LANES)})"
    gap = "coalesce(get(positions, n + 1) - here, 1)"
    prefix_sums = (
        passages.repartition(choose_task_count(passages), *_PASSAGE_KEY)
        .selectExpr("*", "explode(sequence(0, size(hits) - 1)) AS n")
        .selectExpr("*", "hits[n].position AS position", "hits[n].shingle AS shingle")
        .withColumn(
            "words", expr(f"sum({_hit_weight_sql('n', settings)}) {running_window}")
        )
        .withColumn("votes", expr(_bit_votes_sql(over=running_window)))
        .groupBy(*_PASSAGE_KEY, "doc_size")
        .agg(expr("sort_array(collect_list(struct(position, words, votes))) AS hits"))
        .selectExpr(
            *_PASSAGE_KEY,
            "doc_size",
            "hits.position AS positions",
            "hits.words AS words",
            f"concat(array({zero_votes}), hits.votes) AS tallies",
            f"flatten(transform(positions, (here, n) -> array_repeat(n + 1, {gap}))) AS seen",
        )
    )
    end_offset = "least(position + size - positions[0], size(seen)) - 1"
    covered_words = (
        f"words[start + n_hits - 1] - words[start] + {settings.shingle_words}"
    )
    votes = [f"through.lane{lane} - before.lane{lane}" for lane in _LANES]
    return (
        prefix_sums.selectExpr("*", "posexplode_outer(positions) AS (start, position)")
        .where(f"position DIV {_passage_stride(item_sizes)} = passage")
        .withColumn("size", expr(f"explode(array({', '.join(map(str, item_sizes))}))"))
        .withColumn("n_hits", expr(f"seen[{end_offset}] - start"))
        .where(_could_match_sql(covered_words, "size", settings))
        .selectExpr(
            "*", "tallies[start] AS before", "tallies[start + n_hits] AS through"
        )
        .withColumn("fingerprint", expr(_fingerprint_sql(votes, "n_hits")))
        .select(*_PASSAGE_KEY, "start", "n_hits", "size", "fingerprint")
    )


def _join_within_radius(
    windows: DataFrame, items: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Join windows to items of the same size within the Hamming radius.

    Returns distinct (passage key, start, n_hits, item) rows.
    """
    blocks = bit_blocks(settings.n_blocks)
    variants = [
        f"struct({sum(block)}L AS mask, {sum(flipped)}L AS flips)"
        for block in blocks
        for n_flipped in range(settings.radius // settings.n_blocks + 1)
        for flipped in combinations(block, n_flipped)
    ]
    index = items.selectExpr(
        "item", "size", "item_print", f"inline(array({', '.join(variants)}))"
    )
    index = index.selectExpr("* EXCEPT (flips)", "(item_print & mask) ^ flips AS bits")
    masks = ", ".join(f"{sum(block)}L" for block in blocks)
    probes = materialize(windows).withColumn("mask", expr(f"explode(array({masks}))"))
    probes = probes.withColumn("bits", expr("fingerprint & mask"))

    join_keys = ["size", "mask", "bits"]
    if items.count() * len(variants) <= INDEX_BROADCAST_ROWS.of(items):
        joined = probes.join(broadcast(index), join_keys)
    else:
        joined = tiled_join(probes, index, join_keys)
    within_radius = joined.where(
        f"bit_count(fingerprint ^ item_print) <= {settings.radius}"
    )
    return within_radius.select(*_PASSAGE_KEY, "start", "n_hits", "item").distinct()
