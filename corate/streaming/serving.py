"""Streaming jobs for online predictions, accuracy monitoring and model updates."""

from collections.abc import Iterator
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from corate.functions.calendar import MICROS_PER_HOUR, micros_between, utc_day
from corate.functions.numeric import clamp_rating, root_mean_square, round_decimals
from corate.operators import als
from corate.operators.cleaning import get_valid_ratings
from corate.operators.item_cf import link_index, predict_ungated
from corate.operators.matrix import KEY, SIDES, RatingMatrix, opposite_side
from corate.operators.scores import get_valid_scores
from corate.operators.skew import balanced_join, can_broadcast, lookup_join
from corate.sources.partitioned import read_partitioned
from corate.sources.sinks import append_batch, read_batches, read_batches_stream
from corate.storage import materialize
from corate.stores.models import ModelStore
from corate.stores.parameters import has_parameters
from corate.streaming.job import (
    Stage,
    StreamingJob,
    for_each_stateful_batch,
    upsert_sink,
)
from corate.streaming.ratings import IncrementalRefreshJob

# A score is evaluated against the ratings that follow within this many hours.
MATCH_HOURS = 168

_NODE_KEY_COLUMNS = ["side", "id"]

# An event is a rating if its scorer is null, and a score otherwise.
_EVENTS_SCHEMA = "user_id bigint, item_id bigint, value double, at timestamp, scorer string, batch bigint"
_MATCHES_SCHEMA = (
    "user_id bigint, item_id bigint, scorer string, scored_at timestamp, error double"
)


class RequestScorer(StreamingJob):
    """Scores each request once, using the user's most correlated items in ``matrix``.

    ``basis`` is ``neighbors``, ``item_mean`` if there are no such items, or ``none`` if the item is
    unknown.
    """

    def __init__(self, matrix: RatingMatrix, folder: str):
        super().__init__(matrix.cells.sparkSession, folder)
        self._index = link_index(matrix)
        self._item_means = materialize(matrix.means("item"))
        self._answers = f"{folder}/answers"

    def stages(self, stream: DataFrame) -> Iterator[Stage]:
        unique_requests = stream.select("request_id", *KEY).dropDuplicates(
            ["request_id"]
        )
        yield {"answers": for_each_stateful_batch(unique_requests, self._answer)}

    def _answer(self, requests: DataFrame, batch_id: int) -> None:
        scores = predict_ungated(self._index, requests).where("NOT used_fallback")
        joined = lookup_join(requests, self._item_means, ["item_id"], "left")
        joined = lookup_join(joined, scores.select(*KEY, "raw_score"), KEY, "left")
        basis = """CASE WHEN raw_score IS NOT NULL THEN 'neighbors'
                        WHEN item_mean IS NOT NULL THEN 'item_mean'
                        ELSE 'none' END AS basis"""
        prediction = round_decimals(
            clamp_rating("coalesce(raw_score, item_mean)")
        ).alias("prediction")
        append_batch(
            joined.select("request_id", expr(basis), prediction),
            self._answers,
            batch_id,
        )

    def result(self) -> DataFrame:
        schema = "request_id bigint, basis string, prediction double"
        return read_batches(self.spark, self._answers, schema)


class OnlineAccuracy(StreamingJob):
    """Tracks each scorer's daily RMSE against the ratings given in the week after a score.

    Scores and ratings may arrive out of order and arbitrarily late, so all are retained. They are
    stored in the ``events`` table because they would outgrow Spark's state store. Each batch adds
    its new events and appends their matches to ``matches``. A second query aggregates that table.
    """

    def stages(self, scores: DataFrame, ratings: DataFrame) -> Iterator[Stage]:
        events = _normalize_events(
            get_valid_scores(scores), "score", "scored_at", "scorer"
        ).unionByName(
            _normalize_events(get_valid_ratings(ratings), "rating", "rated_at"),
            allowMissingColumns=True,
        )
        yield {"matches": for_each_stateful_batch(events, self._absorb)}
        daily_stats = (
            read_batches_stream(self.spark, f"{self.folder}/matches", _MATCHES_SCHEMA)
            .groupBy("scorer", utc_day("scored_at").alias("day"))
            .agg(expr("count(*) AS n_matches"), root_mean_square("error").alias("rmse"))
        )
        yield {
            "days": upsert_sink(daily_stats, f"{self.folder}/days", ["day", "scorer"])
        }

    def _absorb(self, events: DataFrame, batch_id: int) -> None:
        path = f"{self.folder}/events"
        is_prior_batch = f"batch < {batch_id}"
        deduped = events.distinct()
        if batch_id:
            history = (
                read_batches(self.spark, path, _EVENTS_SCHEMA)
                .where(is_prior_batch)
                .drop("batch")
            )
            deduped = events.subtract(_prefilter_by_event_keys(history, events))
        append_batch(deduped.selectExpr("*", f"{batch_id}L AS batch"), path, batch_id)

        candidates = _prefilter_by_event_keys(
            read_batches(self.spark, path, _EVENTS_SCHEMA), events
        )
        new_events = candidates.where(f"batch = {batch_id}")
        matches = _matches(new_events, candidates)
        if batch_id:
            matches = matches.union(
                _matches(candidates.where(is_prior_batch), new_events)
            )
        append_batch(matches, f"{self.folder}/matches", batch_id)

    def result(self) -> DataFrame:
        schema = "scorer string, day date, n_matches bigint, rmse double"
        return read_partitioned(self.spark, f"{self.folder}/days", schema)


def _normalize_events(
    df: DataFrame, value_col: str, time_col: str, *extra_cols: str
) -> DataFrame:
    """Convert rows to events. Adding zero normalizes -0.0 to 0.0 for deduplication."""
    id_exprs = [f"bigint({id_col}) AS {id_col}" for id_col in KEY]
    events = df.selectExpr(
        *id_exprs,
        f"{value_col} + 0D AS value",
        f"timestamp({time_col}) AS at",
        *extra_cols,
    )
    return events.dropna()


def _prefilter_by_event_keys(history: DataFrame, events: DataFrame) -> DataFrame:
    """Filter ``history`` to the keys in ``events`` to avoid shuffling unrelated rows.

    Returns ``history`` unfiltered if ``events`` is too large to broadcast.
    """
    if not can_broadcast(events):
        return history
    return history.join(broadcast(events.select(*KEY)), KEY, "left_semi")


def _matches(scores: DataFrame, ratings: DataFrame) -> DataFrame:
    """Match score events in ``scores`` to rating events in ``ratings`` and compute the errors.

    This is a range join bucketed by week: each score joins to its own bucket and the next.
    """
    window_micros = MATCH_HOURS * MICROS_PER_HOUR
    week_expr = f"unix_micros(at) DIV {window_micros}"
    exploded_weeks = f"explode(array({week_expr}, {week_expr} + 1)) AS week"
    scores = scores.where("scorer IS NOT NULL").selectExpr(
        *KEY, "scorer", "value AS score", "at AS scored_at", exploded_weeks
    )
    ratings = ratings.where("scorer IS NULL").selectExpr(
        *KEY, "value AS rating", "at AS rated_at", f"{week_expr} AS week"
    )
    return (
        balanced_join(scores, ratings, [*KEY, "week"])
        .where(micros_between("scored_at", "rated_at").between(0, window_micros))
        .select(
            *KEY,
            "scorer",
            "scored_at",
            (col("rating") - clamp_rating("score")).alias("error"),
        )
    )


class FactorModelUpdater(IncrementalRefreshJob):
    """Fits a factor model to ``initial_ratings`` and updates it incrementally from the change feed.

    Each batch runs one ALS iteration for only the changed users and items, over all their current
    ratings. When an ID gains a vector, its neighbors in the rating graph are re-solved, until no
    new vectors appear. Every ID adjacent to an ID with a vector therefore has one too, fitted to
    all its ratings, and an ID with no such neighbor loses its vector. Other vectors are unchanged,
    so retrain periodically. Replaying a batch after its vectors were stored applies one extra
    iteration to them.
    """

    def __init__(
        self,
        initial_ratings: DataFrame,
        folder: str,
        settings: als.AlsSettings = als.AlsSettings(),
    ):
        super().__init__(initial_ratings, folder, looked_up_by=KEY)
        if not has_parameters(self.spark, f"{folder}/model"):
            ModelStore.save(
                als.fit(RatingMatrix(self.cells()), settings), f"{folder}/model"
            )
        self.models = ModelStore(self.spark, f"{folder}/model")

    def refresh(self, changes: DataFrame) -> None:
        pending = {side: changes.select(f"{side}_id") for side in SIDES}
        updates = self.models.load(matching=pending["user"].limit(0)).vectors
        for side in cycle(SIDES):
            if pending[side].isEmpty():
                break
            id_col = f"{side}_id"
            other_side = opposite_side(side)
            ids, pending[side] = materialize(pending[side].distinct()), pending[
                side
            ].limit(0)
            matrix = RatingMatrix(self.cells(ids))
            model = self._model_for(matrix.cells, updates)
            node_keys = ids.selectExpr(f"'{side}' AS side", f"{id_col} AS id")
            solved = node_keys.join(
                model.solve(matrix, side), _NODE_KEY_COLUMNS, "left"
            )
            updates = materialize(
                updates.join(node_keys, _NODE_KEY_COLUMNS, "left_anti").union(solved)
            )

            new_ids = (
                als.FactorModel(updates.dropna(), model.settings)
                .of(side)
                .select(id_col)
            )
            new_ids = materialize(new_ids.join(model.of(side), id_col, "left_anti"))
            neighbors = matrix.attach_in_pages(
                matrix.cells.select(*KEY), new_ids, side, "left_semi"
            )
            pending[other_side] = materialize(
                pending[other_side].union(neighbors.select(f"{other_side}_id"))
            )
        self.models.upsert(updates)

    def _model_for(self, ratings: DataFrame, updates: DataFrame) -> als.FactorModel:
        """Return a model with the current vectors of at least the IDs in ``ratings``.

        Large inputs get the full model, since filtering by many IDs would shuffle every vector.
        """
        if not can_broadcast(ratings):
            return _apply_vector_changes(self.models.load(), updates)
        node_ids = ratings.select("user_id").union(ratings.select("item_id")).distinct()
        model = _apply_vector_changes(self.models.load(matching=node_ids), updates)
        return als.FactorModel(materialize(model.vectors), model.settings)

    def result(self) -> DataFrame:
        return self.models.load().vectors


def _apply_vector_changes(
    model: als.FactorModel, updates: DataFrame
) -> als.FactorModel:
    """Return the model with ``updates`` upserted. A row with null features deletes its vector."""
    vectors = model.vectors.join(updates, _NODE_KEY_COLUMNS, "left_anti").union(
        updates.dropna()
    )
    return als.FactorModel(vectors, model.settings)
