"""Score documents for toxicity and filter them with per-language thresholds.

A convolutional classifier is trained on a bounded sample of the labelled texts, then broadcast to
score every full text without a shuffle. Thresholds are calibrated on all labelled documents, each
scored by a model that was not trained on it. A score depends only on the text.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    expr,
    least,
    lit,
    shiftleft,
    shiftrightunsigned,
    substring,
    transform,
    xxhash64,
)

from corate.llm import text_cnn
from corate.llm.batches import (
    Batches,
    iter_list_arrays,
    serialize_arrays,
    deserialize_arrays,
)
from corate.llm.corpus import DOC_KEY, with_doc_key, tokenize_words, exclude_documents
from corate.llm.text_cnn import STEM_BITS, CnnSettings, TextCnn
from corate.operators.skew import lookup_join
from corate.storage import materialize

_SCORE_STEPS = 200
_STEM_LETTERS = 5


@dataclass(frozen=True)
class ToxicitySettings:
    """Training uses at most ``sample_texts`` texts and ``sample_words`` words per class.

    For calibration, the training texts are split into ``calibration_folds`` folds, each scored by a
    model trained on the others. A language needs at least ``min_labels`` labelled documents per
    class to get its own threshold.
    """

    sample_texts: int = 6_000
    sample_words: int = 4_000_000
    calibration_folds: int = 8
    min_labels: int = 10
    network: CnnSettings = CnnSettings()


def classify_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Return the document key, doc_id, lang, score, threshold and ``rejected`` flag for each row.

    ``docs`` must include ``lang``; null is treated as its own language. ``labels`` has ``doc_id``
    and ``toxic``. Labels other than 0 and 1 are ignored, and 1 takes precedence on conflict. Null
    and empty texts are scored as texts with no words. With no labels, nothing is rejected.
    Duplicate rows and rows with a null id are scored normally.
    """
    parsed_labels = labels.selectExpr(
        "doc_id", "try_cast(toxic AS int) AS toxic"
    ).dropna()
    labels = (
        parsed_labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    labels = materialize(labels.join(docs.select("doc_id"), "doc_id", "left_semi"))
    sample = _sample_training_texts(docs, labels, settings)
    scores = materialize(score_texts(docs, _fit(sample, settings.network)))
    out_of_sample_scores = (
        scores.join(labels, "doc_id")
        .join(
            broadcast(materialize(_score_out_of_fold(sample, settings))),
            "doc_id",
            "left",
        )
        .withColumn("score", coalesce("fold_score", "score"))
    )
    thresholds, fallback = calibrate(out_of_sample_scores, settings.min_labels)
    keyed_scores = scores.withColumn("language", xxhash64("lang"))
    return (
        lookup_join(keyed_scores, thresholds, ["language"], "left")
        .select(
            *scores.columns, coalesce("threshold", lit(fallback)).alias("threshold")
        )
        .withColumn("rejected", expr("score >= threshold"))
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Return the rows of ``docs`` that ``classify_toxicity`` does not reject."""
    rejected = classify_toxicity(docs, labels, settings).where("rejected")
    # Rejected keys grow with the corpus, so they can't be broadcast. A hash join avoids sorting text.
    return exclude_documents(
        docs, materialize(rejected.select(*DOC_KEY)).hint("shuffle_hash")
    )


def score_texts(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Return the document key, doc_id, lang and model ``score`` (0 to 1) for each row."""
    weights = docs.sparkSession.sparkContext.broadcast(serialize_arrays(model))

    @arrow_udf("double")
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predict_proba = TextCnn(*deserialize_arrays(weights.value)).probability
        for texts in batches:
            yield pa.array(map(predict_proba, iter_list_arrays(texts)), pa.float64())

    return (
        with_doc_key(docs, "lang")
        .withColumn("score", score_udf(_hashed_words()))
        .drop("text")
    )


def calibrate(scored: DataFrame, min_labels: int) -> tuple[DataFrame, float]:
    """Find the thresholds that minimise errors on (lang, score, toxic), breaking ties towards 0.5.

    Returns (language, threshold) for languages with enough labels, where ``language`` is the hash
    of ``lang``, and a fallback threshold pooled over all languages (0.5 if labels are too few).
    """
    bin_expr = f"int(least(floor(score * {_SCORE_STEPS}), {_SCORE_STEPS - 1})) AS step"
    histogram = materialize(
        scored.groupBy(xxhash64("lang").alias("language"), expr(bin_expr)).agg(
            expr("count_if(toxic = 1) AS n_toxic"),
            expr("count_if(toxic = 0) AS n_clean"),
        )
    )
    pooled = _best_thresholds(
        histogram.withColumn("language", lit(0)), min_labels
    ).first()
    return materialize(_best_thresholds(histogram, min_labels)), (
        pooled.threshold if pooled else 0.5
    )


def _best_thresholds(histogram: DataFrame, min_labels: int) -> DataFrame:
    languages = histogram.select("language").distinct()
    grid = languages.selectExpr(
        "*", f"explode(sequence(0, {_SCORE_STEPS - 1}))", "0L", "0L"
    )
    lang_window = Window.partitionBy("language")
    preceding_bins = lang_window.orderBy("step").rowsBetween(
        Window.unboundedPreceding, -1
    )
    extra_errors = F.sum(expr("n_toxic - n_clean")).over(preceding_bins)
    minority_count = least(
        F.sum("n_toxic").over(lang_window), F.sum("n_clean").over(lang_window)
    )
    best_bin_expr = (
        f"min(struct(extra_errors, abs(2 * step - {_SCORE_STEPS}), step)).step"
    )
    return (
        histogram.union(grid)
        .groupBy("language", "step")
        .agg(expr("sum(n_toxic) AS n_toxic"), expr("sum(n_clean) AS n_clean"))
        .withColumns({"extra_errors": extra_errors, "rarer_class": minority_count})
        .where(f"step > 0 AND rarer_class >= {min_labels}")
        .groupBy("language")
        .agg(expr(f"{best_bin_expr} / {_SCORE_STEPS} AS threshold"))
    )


def _hashed_words() -> Column:
    def hash_word(word: Column) -> Column:
        stem = shiftrightunsigned(
            xxhash64(substring(word, 1, _STEM_LETTERS)), 64 - STEM_BITS
        )
        return shiftleft(xxhash64(word), STEM_BITS).bitwiseOR(stem)

    return transform(tokenize_words("text"), hash_word)


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Deterministically sample full texts as (doc_id, draw, toxic, words), within both limits."""
    hashed_labels = labels.withColumn("draw", xxhash64("doc_id"))
    clean, toxic = (
        hashed_labels.where(f"toxic = {label}")
        .orderBy("draw")
        .limit(settings.sample_texts)
        for label in (0, 1)
    )
    texts = materialize(
        with_doc_key(docs)
        .join(broadcast(clean.union(toxic)), "doc_id")
        .groupBy("doc_id", "draw", "toxic")
        .agg(F.max("text").alias("text"))
        .select("doc_id", "draw", "toxic", _hashed_words().alias("words"))
    )
    within_word_limit = (
        texts.selectExpr("draw", "toxic", "size(words) AS n_words")
        .where(f"n_words <= {settings.sample_words}")
        .withColumn(
            "so_far", F.sum("n_words").over(Window.partitionBy("toxic").orderBy("draw"))
        )
        .where(f"so_far <= {settings.sample_words}")
    )
    return texts.join(broadcast(within_word_limit), "draw", "left_semi")


def _train(batches: Iterable[pa.RecordBatch], network: CnnSettings) -> TextCnn:
    # Deduplicate examples, or every word in a duplicated text would look predictive of its class.
    examples = {
        (content_hash.as_py(), toxic.as_py()): words
        for batch in batches
        for content_hash, toxic, words in zip(
            batch["content"], batch["toxic"], iter_list_arrays(batch["words"])
        )
    }
    return text_cnn.train(
        list(examples.values()), [toxic for _, toxic in examples], network
    )


def _fit(sample: DataFrame, network: CnnSettings) -> TextCnn:
    """Train in a single task, since the sample is bounded, and collect only the weights."""

    def train_partition(batches: Batches) -> Batches:
        yield pa.record_batch({"weights": [serialize_arrays(_train(batches, network))]})

    rows = sample.repartition(1).sortWithinPartitions("draw")
    rows = rows.select(xxhash64("words").alias("content"), "toxic", "words")
    results = rows.mapInArrow(train_partition, "weights binary").collect()
    return (
        TextCnn(*deserialize_arrays(results[0].weights))
        if results
        else text_cnn.train([], [], network)
    )


def _score_out_of_fold(sample: DataFrame, settings: ToxicitySettings) -> DataFrame:
    """Return out-of-fold (doc_id, fold_score), one task per fold. Duplicate texts share a fold."""

    def score_fold(batches: Batches) -> Batches:
        splits = [
            (batch.filter(batch["fitted"]), batch.filter(batch["scored"]))
            for batch in batches
        ]
        model = _train((training for training, _ in splits), settings.network)
        for _, held_out in splits:
            scores = pa.array(
                map(model.probability, iter_list_arrays(held_out["words"])),
                pa.float64(),
            )
            yield pa.record_batch({"doc_id": held_out["doc_id"], "fold_score": scores})

    n_folds = settings.calibration_folds
    is_held_out = expr(f"pmod(content, {n_folds}) = fold")
    return (
        sample.withColumn("content", xxhash64("words"))
        .withColumn("fold", expr(f"explode(sequence(0, {n_folds - 1}))"))
        .repartitionById(n_folds, "fold")
        .sortWithinPartitions("draw")
        .withColumns({"scored": is_held_out, "fitted": ~is_held_out})
        .mapInArrow(score_fold, "doc_id bigint, fold_score double")
    )
