"""A byte-level logistic context-mixing language model trained on a whole corpus.

The corpus is first aggregated into a table of distinct events (see ``bit_predictors``) and their
counts. Per-context bit counts are sums over that table. The mixer weights and the probability map
are then trained online in one pass: all occurrences are split into batches of doubling size, and
each batch is predicted by the current model and then used to update it with a Newton step. Tasks
only sum gradients, so the model does not depend on how the corpus is partitioned.

Every context has its own counts, so the table grows with the corpus and stays in Spark, sharded as
described in ``context_counts``. Only the costs of the most frequent events are broadcast. All other
events are shuffled to their shards for scoring.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import chain, combinations_with_replacement, groupby, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from corate.llm.batches import Batches, serialize_arrays, deserialize_arrays
from corate.llm.bit_predictors import (
    N_GATES,
    N_INPUTS,
    N_KNOTS,
    Prediction,
    code_lengths,
    hashed,
    predict,
    iter_text_events,
)
from corate.llm.context_counts import (
    TRIGRAM_MASK,
    ShardLayout,
    partition_by_shard,
    iter_bit_counts,
    coalesce_chunks,
    deserialize_pairs,
    marginalize_counts,
    aggregate_counts,
)
from corate.llm.corpus import DOC_KEY, with_doc_key
from corate.settings import SHUFFLE_PARTITIONS, Setting
from corate.storage import materialize, materialize_result, releasing_shuffles

# The broadcast cost table has 2^22 slots (64 MB). Its size affects speed but never scores.
TABLE_BITS = 22

# Bytes of training text per shard of counts.
BYTES_PER_SHARD = Setting("spark.corate.llm.bytesPerShard", 4 << 20)

# Cumulative fraction of the corpus processed after each training batch.
_TRAINING_SCHEDULE = (0, *(2.0**-n for n in range(7, -1, -1)))

# Bytes of text sampled per shard to detect hot trigrams. This only affects which shard an event
# is assigned to.
_SAMPLED_BYTES_PER_SHARD = 1 << 15

_EVENTS_PER_SORT = 3 << 20
_EVENTS_PER_LOOKUP = 1 << 17
_PAGE_SIZE = 1 << 15

# Newton step settings: damping added to the curvature, maximum step length, and the decay factor
# for curvature from earlier batches, which was measured on an older model.
_DAMPING, _MAX_STEP, _MEMORY = 20.0, 0.4, 0.5

# Each event has two costs: one from the full counts, and one with a single occurrence left out.
_COST_COLUMNS = ["bits", "left_out_bits"]
_EVENT_COST_DTYPE = np.dtype(
    [("event", np.int64), *[(name, np.float32) for name in _COST_COLUMNS]]
)
_RARE_COSTS_SCHEMA = "row bigint, bits double, left_out_bits double"
_SHARDS = "shard bigint, tallies binary"
_PIECES = "shard bigint, piece binary"

# A row holds either a document with the cost of its frequent events, or a chunk of rare events.
_PARTIAL_SCORE_SCHEMA = pa.schema(
    dict.fromkeys([*DOC_KEY, "doc_id", "row", "n_bytes", "shard"], pa.int64())
    | dict.fromkeys(_COST_COLUMNS, pa.float64())
    | {"piece": pa.binary()}
)


@dataclass(frozen=True)
class Mixer:
    """State sent to every task: order-2 counts, mixer weights and probability map corrections."""

    counts: Broadcast
    weights: np.ndarray
    corrections: np.ndarray

    def tallies(self, shard: bytes) -> list[np.ndarray]:
        """Return the five count tables needed to score a shard's events."""
        return [self._first_order, self.counts.value, *deserialize_arrays(shard)]

    def costs(self, events: np.ndarray, count_tables: list[np.ndarray]) -> np.ndarray:
        """Return a (2 x n) array of event costs, with rows ordered as in ``_COST_COLUMNS``."""
        costs = np.empty((2, len(events)), np.float32)
        for chunk, chunk_counts in iter_bit_counts(events, count_tables):
            predict_chunk = partial(
                predict, events[chunk], chunk_counts, self.weights, self.corrections
            )
            costs[:, chunk] = code_lengths(predict_chunk()), code_lengths(
                predict_chunk(counted=True)
            )
        return costs

    @cached_property
    def _first_order(self) -> np.ndarray:
        return marginalize_counts(self.counts.value, 1)


@dataclass(frozen=True)
class MixingModel(Mixer):
    """A mixer with its (shard, tallies) table of order-3, order-4 and full-event counts."""

    shards: DataFrame
    layout: ShardLayout
    table_bits: int

    @property
    def mixer(self) -> Mixer:
        return Mixer(self.counts, self.weights, self.corrections)

    def predict(self, events: np.ndarray, counted: bool = False) -> Prediction:
        """Predict a few events on the driver for inspection, fetching one shard at a time."""
        shard_ids = self.layout.shard_of(events)
        counts = np.zeros((N_INPUTS - 1, len(events), 8, 2), np.float32)
        for shard in np.unique(shard_ids):
            shard_row = self.shards.where(f"shard = {shard}").first()
            count_tables = self.tallies(
                shard_row.tallies if shard_row else _serialize_counts([])
            )
            indices = np.flatnonzero(shard_ids == shard)
            for chunk, chunk_counts in iter_bit_counts(events[indices], count_tables):
                counts[:, indices[chunk]] = chunk_counts
        return predict(events, list(counts), self.weights, self.corrections, counted)


def fit_mixer(docs: DataFrame, table_bits: int = TABLE_BITS) -> MixingModel:
    """Train on every byte of every row. Empty input gives a model that scores 8 bits per byte.

    The counts are stored in a scratch table, so the model is valid only in its ``scratch_scope``.
    """
    if not 14 <= table_bits <= 26:
        raise ValueError("table_bits must be from 14 to 26")
    spark = docs.sparkSession
    texts = _select_binary_texts(docs).select("text")
    layout = _layout(texts)
    with releasing_shuffles(spark):
        shards = _count_events_by_shard(texts, layout)
    starts = layout.starts.tolist()
    primary_shards = shards.where(
        (col("shard") < starts[0]) | col("shard").isin(starts)
    )
    model = MixingModel(
        spark.sparkContext.broadcast(_second_order_counts(primary_shards)),
        weights=np.repeat(
            np.float32([[0.25]] * (N_INPUTS - 1) + [[0]]), N_GATES, axis=1
        ),
        corrections=np.zeros(N_KNOTS, np.float32),
        shards=shards,
        layout=layout,
        table_bits=table_bits,
    )
    curvature = (0.0, 0.0)
    for batch_bounds in pairwise(_TRAINING_SCHEDULE):
        model, curvature = _train_step(model, curvature, batch_bounds)
    return model


def score_bits(docs: DataFrame, model: MixingModel) -> DataFrame:
    """Return the document key, doc_id, n_bytes, bits, left_out_bits and bits_per_byte per row.

    Each text is normalized to ASCII-lowercased words separated by single spaces, followed by an
    end marker, so a null or empty text is one byte. Rows are scored independently, regardless of id.

    The model memorizes its training texts, including low-quality ones. Evaluate training texts with
    ``left_out_bits``, the leave-one-out cost, which removes each byte from the counts before scoring
    it, as during training.
    """
    spark = docs.sparkSession
    head = spark.sparkContext.broadcast(_build_cost_table(model))

    def score() -> DataFrame:
        texts = _select_binary_texts(docs).withColumn(
            "row", monotonically_increasing_id()
        )
        score_frequent = partial(_score_frequent, head, model.layout)
        partial_scores = materialize(
            texts.mapInArrow(score_frequent, from_arrow_schema(_PARTIAL_SCORE_SCHEMA))
        )
        rare_events = partial_scores.where("row IS NULL").select("shard", "piece")
        rare_costs = (
            _repartition_by_shard(
                rare_events.unionByName(model.shards, allowMissingColumns=True)
            )
            .sortWithinPartitions("shard", isnull("tallies"))
            .mapInArrow(partial(_score_rare, model.mixer), _RARE_COSTS_SCHEMA)
            .groupBy("row")
            .agg(*[expr(f"sum({name}) AS rare_{name}") for name in _COST_COLUMNS])
        )
        total_exprs = [
            f"{name} + coalesce(rare_{name}, 0) AS {name}" for name in _COST_COLUMNS
        ]
        return (
            partial_scores.where("row IS NOT NULL")
            .join(rare_costs, "row", "left")
            .selectExpr(*DOC_KEY, "doc_id", "n_bytes", *total_exprs)
        )

    with releasing_shuffles(spark):
        scored = materialize_result(spark, score)
    head.destroy()
    return scored.withColumn("bits_per_byte", expr("bits / n_bytes"))


def _repartition_by_shard(df: DataFrame) -> DataFrame:
    """Repartition with an explicit count so Spark cannot coalesce these few compute-heavy rows."""
    return df.repartition(SHUFFLE_PARTITIONS.of(df), "shard")


def _select_binary_texts(docs: DataFrame) -> DataFrame:
    return with_doc_key(docs).select(*DOC_KEY, "doc_id", col("text").cast("binary"))


def _iter_event_batches(
    texts: Iterable[pa.Scalar], max_events: int
) -> Iterator[tuple[list[int], list[int], np.ndarray]]:
    """Yield up to ``max_events`` events at a time, with each chunk's row index and start offset."""
    rows, starts, size = [], [], 0
    events = np.empty(max_events, np.int64)
    for row, text in enumerate(texts):
        for chunk in iter_text_events(text.as_py()):
            if size + len(chunk) > len(events):
                yield rows, starts, events[:size]
                rows, starts, size = [], [], 0
            rows.append(row)
            starts.append(size)
            size += len(chunk)
            events[starts[-1] : size] = chunk
    if rows:
        yield rows, starts, events[:size]


def _count_events(layout: ShardLayout, batches: Batches) -> Batches:
    """Pre-aggregate event counts in a task, flushing every one to two million distinct events."""
    event_counts = aggregate_counts([])
    texts = (text for batch in batches for text in batch["text"])
    for _, _, events in _iter_event_batches(texts, _EVENTS_PER_SORT):
        if event_counts.size > _EVENTS_PER_SORT:
            yield partition_by_shard(event_counts, layout)
            event_counts = aggregate_counts([])
        event_counts = aggregate_counts(
            [event_counts, np.stack(np.unique(events, return_counts=True))]
        )
    yield partition_by_shard(event_counts, layout)


def _serialize_counts(chunks: Iterable[np.ndarray]) -> bytes:
    event_counts = aggregate_counts(chunks)
    fourth_order = marginalize_counts(event_counts, 4)
    return serialize_arrays(
        [marginalize_counts(fourth_order, 3), fourth_order, event_counts]
    )


def _count_shard(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
    chunks = (
        deserialize_pairs(payload) for batch in batches for payload in batch["piece"]
    )
    yield pa.record_batch({"shard": [key[0]], "tallies": [_serialize_counts(chunks)]})


def _layout(texts: DataFrame) -> ShardLayout:
    """Allocate dedicated shards to hot trigrams in proportion to their share of distinct events.

    A trigram is hot if it would fill at least two shards, so there are fewer of them than shards.
    """

    def count_trigrams(batches: Batches) -> Batches:
        sample = (text for batch in batches for text in batch["text"])
        for _, _, events in _iter_event_batches(sample, _EVENTS_PER_SORT):
            distinct_events, _ = np.unique(events, return_counts=True)
            trigram_counts = np.unique(
                distinct_events & TRIGRAM_MASK, return_counts=True
            )
            yield pa.record_batch(list(trigram_counts), ["trigram", "n"])

    n_bytes = texts.selectExpr("coalesce(sum(octet_length(text) + 1L), 1)").first()[0]
    n_shards = ceil(n_bytes / BYTES_PER_SHARD.of(texts))
    sample = texts.sample(
        min(n_shards * _SAMPLED_BYTES_PER_SHARD / n_bytes, 1.0), seed=0
    )
    counts = sample.mapInArrow(count_trigrams, "trigram bigint, n bigint").groupBy(
        "trigram"
    )
    counts = materialize(counts.agg(expr("sum(n) AS n")))
    n_dedicated = F.round(
        col("n") / counts.selectExpr("sum(n)").scalar() * n_shards
    ).cast("bigint")
    hot = sorted(
        counts.select("trigram", n_dedicated.alias("n")).where("n > 1").collect()
    )
    trigrams, shard_counts = np.array(hot, np.int64).reshape(-1, 2).T
    return ShardLayout(trigrams, np.cumsum([n_shards, *shard_counts]))


def _count_events_by_shard(texts: DataFrame, layout: ShardLayout) -> DataFrame:
    """Count events by shard, then merge and replicate each hot trigram's order-4 counts."""

    def emit_partial_counts(batches: Batches) -> Batches:
        for shard in (row for batch in batches for row in batch.to_struct_array()):
            _, fourth_order, _ = deserialize_arrays(shard["tallies"].as_py())
            primary_shard = layout.siblings(shard["shard"].as_py())[0]
            yield pa.record_batch(
                {"shard": [primary_shard], "piece": [serialize_arrays([fourth_order])]}
            )

    def merge_and_replicate(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        chunks = (
            next(deserialize_arrays(payload.as_py()))
            for batch in batches
            for payload in batch["piece"]
        )
        merged = serialize_arrays([aggregate_counts(chunks)])
        for shard in layout.siblings(key[0].as_py()):
            yield pa.record_batch({"shard": [shard], "piece": [merged]})

    def update_shards(batches: Batches) -> Batches:
        for shard in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            *_, event_counts = deserialize_arrays(
                shard["tallies"] or _serialize_counts([])
            )
            (merged,) = deserialize_arrays(shard["piece"])
            payload = serialize_arrays(
                [marginalize_counts(merged, 3), merged, event_counts]
            )
            yield pa.record_batch({"shard": [shard["shard"]], "tallies": [payload]})

    partial_counts = _repartition_by_shard(
        texts.mapInArrow(partial(_count_events, layout), _PIECES)
    )
    shards = materialize(
        partial_counts.groupBy("shard").applyInArrow(_count_shard, _SHARDS)
    )
    if not len(layout.hot):
        return shards
    is_hot = expr(f"shard >= {layout.starts[0]}")
    hot_shards = shards.where(is_hot)
    merged = (
        hot_shards.mapInArrow(emit_partial_counts, _PIECES)
        .groupBy("shard")
        .applyInArrow(merge_and_replicate, _PIECES)
    )
    updated = merged.join(hot_shards.hint("merge"), "shard", "left").mapInArrow(
        update_shards, _SHARDS
    )
    return shards.where(~is_hot).union(materialize(updated))


def _iter_shards(batches: Batches) -> Iterator[bytes]:
    return (shard.as_py() for batch in batches for shard in batch["tallies"])


def _second_order_counts(shards: DataFrame) -> np.ndarray:
    """Collect the order-2 count table. Keys are three bytes, so it has at most 2^24 entries."""

    def marginalize_partition(batches: Batches) -> Batches:
        total = aggregate_counts(
            marginalize_counts(next(deserialize_arrays(shard)), 2)
            for shard in _iter_shards(batches)
        )
        yield pa.record_batch(list(total), ["key", "count"])

    summed = (
        shards.mapInArrow(marginalize_partition, "key bigint, count bigint")
        .groupBy("key")
        .sum("count")
    )
    return aggregate_counts(
        [np.stack([column.to_numpy() for column in summed.toArrow().columns])]
    )


def _frequency_class_cutoff(shards: DataFrame, max_events: int) -> int:
    """Return the lowest ``_frequency_class`` with at most ``max_events`` events in or above it."""

    def count_by_class(batches: Batches) -> Batches:
        for shard in _iter_shards(batches):
            *_, (_, counts) = deserialize_arrays(shard)
            histogram = np.unique(_frequency_class(counts), return_counts=True)
            yield pa.record_batch(list(histogram), ["class", "size"])

    histogram = (
        shards.mapInArrow(count_by_class, "class smallint, size bigint")
        .groupBy("class")
        .sum("size")
    )
    for frequency_class, size in sorted(histogram.collect(), reverse=True):
        max_events -= size
        if max_events < 0:
            return frequency_class + 1
    return 0


def _frequency_class(counts: np.ndarray) -> np.ndarray:
    return (8 * np.log2(counts)).astype(np.int16)


def _build_cost_table(model: MixingModel) -> np.ndarray:
    """Build a hash table of the most frequent events and their costs.

    Each bucket has two slots. Empty slots have NaN costs.
    """
    mixer = model.mixer
    n_buckets = 1 << model.table_bits - 1
    min_class = _frequency_class_cutoff(model.shards, n_buckets)

    def compute_costs(batches: Batches) -> Batches:
        for count_tables in map(mixer.tallies, _iter_shards(batches)):
            classes = _frequency_class(count_tables[-1][1])
            events = count_tables[-1][0][classes >= min_class]
            classes = classes[classes >= min_class]
            columns = [events, *mixer.costs(events, count_tables), classes]
            yield pa.record_batch(columns, [*_EVENT_COST_DTYPE.names, "class"])

    schema = "event bigint, bits float, left_out_bits float, class smallint"
    head = model.shards.mapInArrow(compute_costs, schema).toArrow()
    pending = np.empty(len(head), _EVENT_COST_DTYPE)
    sort_order = head["class"].to_numpy().argsort(kind="stable")
    for name in _EVENT_COST_DTYPE.names:
        pending[name] = head[name].to_numpy()[sort_order]
    del head, sort_order
    pa.default_memory_pool().release_unused()
    table = np.full((2, n_buckets), np.array((0, np.nan, np.nan), _EVENT_COST_DTYPE))
    for entries in table:
        buckets = hashed(pending["event"], model.table_bits - 1)
        entries[buckets] = pending
        pending = pending[entries["event"][buckets] != pending["event"]]
    return table


def _lookup_costs(
    table: np.ndarray, events: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each event's ``_build_cost_table`` entry (zeros on a miss) and the miss indices."""
    buckets = hashed(events, table.shape[1].bit_length() - 1)
    entries = table[0].take(buckets)
    missing = np.flatnonzero((entries["event"] != events) | np.isnan(entries["bits"]))
    entries[missing] = second_slot = table[1].take(buckets[missing])
    missing = missing[
        (second_slot["event"] != events[missing]) | np.isnan(second_slot["bits"])
    ]
    entries[missing] = 0
    return entries, missing


def _score_frequent(head: Broadcast, layout: ShardLayout, batches: Batches) -> Batches:
    """Sum frequent event costs map-side and emit the remaining events with their ``row`` id."""

    def pad_to_schema(
        record_batch: pa.RecordBatch, **extra_columns: np.ndarray
    ) -> pa.RecordBatch:
        nulls = {
            field.name: pa.nulls(len(record_batch), field.type)
            for field in _PARTIAL_SCORE_SCHEMA
        }
        return pa.record_batch(
            nulls
            | dict(zip(record_batch.column_names, record_batch.columns))
            | extra_columns
        )

    for batch in filter(len, batches):
        n_bytes, rare_pairs = np.zeros(len(batch), np.int64), []
        sums = {name: np.zeros(len(batch)) for name in _COST_COLUMNS}
        for rows, starts, events in _iter_event_batches(
            batch["text"], _EVENTS_PER_LOOKUP
        ):
            costs, missing = _lookup_costs(head.value, events)
            row_ids = batch["row"].to_numpy()[rows][
                np.searchsorted(starts, missing, "right") - 1
            ]
            rare_pairs.append(np.stack([events[missing], row_ids]))
            for name, total in sums.items():
                np.add.at(
                    total, rows, np.add.reduceat(costs[name].astype(np.float64), starts)
                )
            np.add.at(n_bytes, rows, np.diff(starts, append=len(events)))
        yield pad_to_schema(batch.drop_columns("text"), n_bytes=n_bytes, **sums)
        yield from (
            pad_to_schema(partition_by_shard(pairs, layout))
            for pairs in coalesce_chunks(rare_pairs)
        )


def _score_rare(mixer: Mixer, batches: Batches) -> Batches:
    """Yield partial sums of rare event costs by row.

    The input must be grouped by shard, with each shard's count tables, if any, before its events.
    """
    rows = (
        row
        for batch in batches
        for row in zip(batch["shard"], batch["tallies"], batch["piece"])
    )
    for _, shard_rows in groupby(rows, key=lambda row: row[0].as_py()):
        first_row = next(shard_rows)
        count_tables = mixer.tallies(first_row[1].as_py() or _serialize_counts([]))
        chunks = (
            deserialize_pairs(payload)
            for *_, payload in chain([first_row], shard_rows)
            if payload.is_valid
        )
        for events, row_ids in coalesce_chunks(chunks):
            events, inverse = np.unique(events, return_inverse=True)
            row_starts = np.flatnonzero(np.append(True, row_ids[1:] != row_ids[:-1]))
            costs = mixer.costs(events, count_tables)
            sums = [
                np.add.reduceat(cost[inverse], row_starts, dtype=np.float64)
                for cost in costs
            ]
            yield pa.record_batch([row_ids[row_starts], *sums], ["row", *_COST_COLUMNS])


def _train_step(
    model: MixingModel, curvature: tuple, batch_bounds: tuple
) -> tuple[MixingModel, tuple]:
    """Take a damped Newton step on the batch between the corpus fractions in ``batch_bounds``."""
    compute_derivatives = partial(_sum_derivatives, model.mixer, batch_bounds)
    sums = _sum_paged_vectors(
        model.shards, compute_derivatives, np.zeros(_Derivatives.SIZE)
    )
    derivatives = _Derivatives(sums)
    mixer_curvature = _MEMORY * curvature[0] + derivatives.mixer_curvature
    map_curvature = _MEMORY * curvature[1] + derivatives.map_curvature
    damped_hessian = mixer_curvature.T + _DAMPING * np.eye(N_INPUTS)
    mixer_step = np.linalg.solve(damped_hessian, derivatives.mixer_slope.T[:, :, None])[
        :, :, 0
    ].T
    mixer_step /= np.maximum(np.linalg.norm(mixer_step, axis=0) / _MAX_STEP, 1)
    # Halve the probability map's step, since the mixer corrects the same errors simultaneously.
    map_step = (derivatives.map_slope / (map_curvature + _DAMPING) / 2).clip(
        -_MAX_STEP, _MAX_STEP
    )
    updated_model = replace(
        model,
        weights=np.ascontiguousarray(model.weights + mixer_step, np.float32),
        corrections=np.float32(model.corrections + map_step),
    )
    return updated_model, (mixer_curvature, map_curvature)


class _Derivatives:
    """Named views into a flat vector of the log-likelihood's gradient and curvature."""

    SIZE = (N_INPUTS + N_INPUTS**2) * N_GATES + 2 * N_KNOTS

    def __init__(self, sums: np.ndarray):
        self.map_slope, self.map_curvature = sums[: 2 * N_KNOTS].reshape(2, -1)
        mixer_sums = sums[2 * N_KNOTS :].reshape(N_INPUTS + 1, N_INPUTS, N_GATES)
        self.mixer_slope = mixer_sums[0]
        self.mixer_curvature = mixer_sums[1:]

    def add(self, prediction: Prediction, counts: np.ndarray) -> None:
        def compute_error_and_variance(
            log_odds: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray]:
            prob = 0.5 + 0.5 * np.tanh(log_odds / 2)
            return (counts * (prediction.bits - prob)).ravel(), (
                counts * prob * (1 - prob)
            ).ravel()

        gates = prediction.gates.ravel()
        inputs = np.array(prediction.inputs, np.float64).reshape(N_INPUTS, -1)
        error, variance = compute_error_and_variance(prediction.mixed)
        for i in range(N_INPUTS):
            self.mixer_slope[i] += np.bincount(gates, error * inputs[i], N_GATES)
        for i, j in combinations_with_replacement(range(N_INPUTS), 2):
            curvature = variance * inputs[i] * inputs[j]
            self.mixer_curvature[i, j] += np.bincount(gates, curvature, N_GATES)
            self.mixer_curvature[j, i] = self.mixer_curvature[i, j]

        error, variance = compute_error_and_variance(prediction.refined)
        knots = prediction.knots.ravel()
        fraction = prediction.past_knot.ravel()
        for knot, weight in ((knots, 1 - fraction), (knots + 1, fraction)):
            self.map_slope += np.bincount(knot, weight * error, N_KNOTS)
            self.map_curvature += np.bincount(knot, weight * variance, N_KNOTS)


def _sum_derivatives(mixer: Mixer, shares: tuple, batches: Batches) -> Batches:
    sums = np.zeros(_Derivatives.SIZE)
    derivatives = _Derivatives(sums)
    for count_tables in map(mixer.tallies, _iter_shards(batches)):
        events, counts = count_tables[-1]
        jitter = hashed(events, 20) / (1 << 20)
        before, after = (np.floor(counts * fraction + jitter) for fraction in shares)
        events, counts = events[after > before], (after - before)[after > before]
        for chunk, chunk_counts in iter_bit_counts(events, count_tables):
            prediction = predict(
                events[chunk],
                chunk_counts,
                mixer.weights,
                mixer.corrections,
                counted=True,
            )
            derivatives.add(prediction, counts[chunk])
    yield from _paginate_vector(sums)


def _paginate_vector(vector: np.ndarray) -> Batches:
    for start in range(0, len(vector), _PAGE_SIZE):
        page = vector[start : start + _PAGE_SIZE]
        if page.any():
            yield pa.record_batch({"start": [start], "page": [page.tobytes()]})


def _sum_paged_vectors(
    df: DataFrame, sum_partition: Callable[[Batches], Batches], total: np.ndarray
) -> np.ndarray:
    """Fill ``total`` with the sum of per-partition vectors, emitted via ``_paginate_vector``.

    Each page is summed separately, as a stream, on the executors, so the driver collects only one
    vector regardless of the number of tasks.
    """

    def sum_pages(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        pages = (
            np.frombuffer(page.as_buffer())
            for batch in batches
            for page in batch["page"]
        )
        yield pa.record_batch({"start": [key[0]], "page": [sum(pages).tobytes()]})

    schema = "start bigint, page binary"
    summed = (
        df.mapInArrow(sum_partition, schema)
        .groupBy("start")
        .applyInArrow(sum_pages, schema)
    )
    for start, page in summed.collect():
        total[start : start + _PAGE_SIZE] = np.frombuffer(page, total.dtype)
    return total
