"""Detect faults in chat transcripts and repair them with minimum-cost edits.

Each row is labeled with the first fault that applies: *blank*, *duplicate* (same role and text as
an earlier row), or *truncated* (does not end in one of ``.!?``). ``edit_search`` chooses the edits
from role initials and fault codes alone, so text never leaves the JVM during the search.

Conversations are split into *pieces* of bounded length; nearly all fit in one. Each piece of a
longer conversation is solved for every pair of entry and exit states. The same search then merges
those solutions recursively over bounded runs of pieces, so the result is still optimal.
"""

from functools import cache
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrow_udf,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    right,
    rtrim,
    sha2,
    transform,
    when,
)

from corate.functions.structure import collect_list_ordered
from corate.llm import edit_search
from corate.llm.batches import Batches
from corate.llm.edit_search import (
    BLANK,
    DUPLICATE,
    FIRST_CHOICE,
    SOUND,
    TRUNCATED,
    USER,
    Move,
)
from corate.operators.ordering import with_index
from corate.operators.skew import HotKeys
from corate.storage import materialize

COUNT_COLUMNS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

_PIECE_KEY = ["conv", "piece"]
_MOVES_TYPE = "array<struct<audit: string, states: string, cost: bigint>>"
_WHITESPACE = " \t\n\v\f\r"


def repair_conversations(turns: DataFrame, piece_rows: int = 128) -> DataFrame:
    """Repair conversations and return one row per piece, with pieces numbered from 0.

    Output columns are conv_id, piece, n_pieces, the ``COUNT_COLUMNS``, audit and turns.

    ``turns`` must have conv_id, turn, role and text; other columns are ignored. Rows are ordered by
    turn (nulls first), then by role and text. A null role or text is treated as empty, so null text
    is blank. Rows with a null ``conv_id`` form one conversation. Repeated rows count as duplicates.
    Texts are compared in full regardless of length, and empty input returns no rows.

    Each repaired turn has ``role``, ``text``, ``edit`` and ``source_turn``. Inserted turns have
    empty text. ``piece_rows`` does not affect which repair is chosen.
    """
    if piece_rows < 2:
        raise ValueError("A piece needs at least two rows")
    rows = turns.selectExpr(
        "coalesce('=' || string(conv_id), '') AS conv",
        "conv_id",
        "bigint(turn) AS turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    long_conversations = materialize(
        rows.groupBy("conv").count().where(f"count > {piece_rows}")
    )
    if long_conversations.isEmpty():
        return _repair_whole(rows)
    hot_keys = HotKeys(rows, "conv")
    short_repairs = _repair_whole(
        hot_keys.join(rows, long_conversations, ["conv"], "left_anti")
    )
    return short_repairs.union(
        _repair_in_pieces(hot_keys.join(rows, long_conversations, ["conv"]), piece_rows)
    )


def get_repaired_turns(pieces: DataFrame) -> DataFrame:
    """Explode pieces into (conv_id, piece, position, role, text, edit, source_turn) rows.

    Sort by piece and position to read a conversation in order.
    """
    exploded = pieces.selectExpr(
        "conv_id", "piece", "posexplode(turns) AS (position, repaired)"
    )
    return exploded.select("conv_id", "piece", "position", "repaired.*")


def repair_report(pieces: DataFrame) -> DataFrame:
    """Return conv_id, the ``COUNT_COLUMNS``, audit and repaired_sha256 for each conversation.

    ``gaps`` counts missing turn numbers between the minimum and maximum, and is null on 64-bit
    overflow. ``illegal`` counts invalid role transitions between adjacent turns. The digest is
    computed over ``role:text`` lines. SHA-256 cannot be parallelized, so the pieces of a long
    conversation are streamed through a single task for hashing.
    """
    lines = expr("array_join(transform(turns, t -> t.role || ':' || t.text), '\\n')")
    streamed_digests = (
        pieces.where("n_pieces > 1 AND size(turns) > 0")
        .select("conv_id", "piece", lines.cast("binary").alias("lines"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "piece")
        .mapInArrow(
            _hash_conversations,
            pieces.selectExpr("conv_id", "string(NULL) AS digest").schema,
        )
    )
    return (
        pieces.withColumn("digest", when(expr("n_pieces = 1"), sha2(lines, 256)))
        .unionByName(streamed_digests, allowMissingColumns=True)
        .groupBy("conv_id")
        .agg(
            *[
                expr(f"try_cast(sum({name}) AS bigint) AS {name}")
                for name in COUNT_COLUMNS
            ],
            array_join(collect_list_ordered("audit", "piece"), "").alias("audit"),
            expr(
                "coalesce(get(collect_list(digest), 0), sha2('', 256)) AS repaired_sha256"
            ),
        )
    )


def _repair_whole(rows: DataFrame) -> DataFrame:
    sorted_rows_sql = (
        "sort_array(collect_list(struct(turn, role, text, false AS is_seen))) AS rows"
    )
    pieces = rows.groupBy("conv_id").agg(expr(sorted_rows_sql))
    pieces = pieces.selectExpr(
        "*", "0L AS piece", "1L AS n_pieces", "slice(rows, 1, 0) AS before"
    )
    return _apply_moves(_with_moves(pieces).withColumn("move", expr("moves[0]")))


def _repair_in_pieces(rows: DataFrame, piece_rows: int) -> DataFrame:
    """Split long conversations into pieces and repair them.

    Each piece carries conversation-wide duplicate flags, and its preceding row in ``before``.
    """
    rows = materialize(rows.withColumn("serial", monotonically_increasing_id()))
    rows = materialize(with_index(rows, ["conv"], ["turn", "role", "text", "serial"]))
    first_occurrences = rows.groupBy("conv", "role", "text").agg(
        expr("min(index) AS index")
    )
    row_piece_sql = f"index DIV {piece_rows}"
    pieces = (
        rows.join(
            first_occurrences.selectExpr("conv", "index", "true AS is_new"),
            ["conv", "index"],
            "left",
        )
        .selectExpr(
            "*",
            f"(count - 1) DIV {piece_rows} + 1 AS n_pieces",
            "struct(turn, role, text, is_new IS NULL AS is_seen) AS row",
            f"explode(sequence({row_piece_sql}, least(index + 1, count - 1) DIV {piece_rows})) AS piece",
        )
        .groupBy(*_PIECE_KEY, "conv_id", "n_pieces")
        .agg(
            expr(
                f"sort_array(collect_list(IF(piece = {row_piece_sql}, row, NULL))) AS rows"
            ),
            expr(f"collect_list(IF(piece = {row_piece_sql}, NULL, row)) AS before"),
        )
    )
    return _apply_moves(_with_best_move(materialize(_with_moves(pieces)), piece_rows))


def _boundary_flags() -> list[Column]:
    return [expr("piece = 0"), expr("piece = n_pieces - 1")]


def _moves_to_arrow(moves: list[list[Move]]) -> pa.Array:
    fields = zip(Move._fields, [pa.string(), pa.string(), pa.int64()])
    return pa.array(moves, pa.list_(pa.struct(list(fields))))


def _with_moves(pieces: DataFrame) -> DataFrame:
    """Add ``faults`` (one fault code per row) and the best ``moves`` for each piece."""

    @arrow_udf(_MOVES_TYPE)
    def find_moves(
        initials: pa.Array, faults: pa.Array, is_first: pa.Array, is_last: pa.Array
    ) -> pa.Array:
        columns = (
            column.to_pylist() for column in (initials, faults, is_first, is_last)
        )
        return _moves_to_arrow(
            list(map(cache(edit_search.moves_through_rows), *columns))
        )

    messages = expr("arrays_zip(rows.role, rows.text)")

    def classify_fault(row: Column, position: Column) -> Column:
        last_char = right(rtrim(row["text"], lit(_WHITESPACE)), lit(1))
        return (
            when(last_char == "", BLANK)
            .when(
                row["is_seen"]
                | (array_position("said", get("said", position)) <= position),
                DUPLICATE,
            )
            .when(~last_char.isin(*".!?"), TRUNCATED)
            .otherwise(SOUND)
        )

    initials = expr("array_join(transform(rows, r -> rpad(r.role, 1)), '')")
    return (
        pieces.withColumn("said", messages)
        .withColumn("faults", array_join(transform("rows", classify_fault), ""))
        .drop("said")
        .withColumn("moves", find_moves(initials, "faults", *_boundary_flags()))
    )


def _with_best_move(pieces: DataFrame, run_size: int) -> DataFrame:
    """Add each materialized piece's ``move`` in the optimal repair of its conversation."""

    @arrow_udf(_MOVES_TYPE)
    def find_moves(runs: pa.Array, is_first: pa.Array, is_last: pa.Array) -> pa.Array:
        candidates = (
            [[Move(**move) for move in moves] for moves in run.as_py()] for run in runs
        )
        boundary_flags = is_first.to_pylist(), is_last.to_pylist()
        return _moves_to_arrow(
            list(map(edit_search.moves_through_pieces, candidates, *boundary_flags))
        )

    resolved = pieces.where("n_pieces = 1").withColumn("move", expr("moves[0]"))
    unresolved = pieces.where("n_pieces > 1")
    if unresolved.isEmpty():
        return resolved
    run_columns = [
        expr(f"piece DIV {run_size} AS run"),
        expr(f"(n_pieces - 1) DIV {run_size} + 1 AS n_runs"),
    ]
    runs = (
        unresolved.groupBy("conv", *run_columns)
        .agg(collect_list_ordered("moves", "piece"))
        .toDF(*_PIECE_KEY, "n_pieces", "offers")
        .select(
            *_PIECE_KEY,
            "n_pieces",
            find_moves("offers", *_boundary_flags()).alias("moves"),
        )
    )
    choices = (
        _with_best_move(materialize(runs), run_size)
        .selectExpr(*_PIECE_KEY, "posexplode(split(move.audit, '')) AS (n, letter)")
        .selectExpr("conv", f"piece * {run_size} + n AS piece", "letter")
    )
    chosen_move = expr(f"moves[ascii(letter) - ascii('{FIRST_CHOICE}')] AS move")
    return resolved.union(
        unresolved.join(choices, _PIECE_KEY).select(*unresolved.columns, chosen_move)
    )


def _apply_moves(pieces: DataFrame) -> DataFrame:
    """Count each piece's faults and apply the edits in its ``move``."""
    turn_numbers = "array_distinct(array_compact(concat(before.turn, rows.turn)))"
    turn_span = f"CAST(array_max({turn_numbers}) AS decimal(20)) - array_min({turn_numbers}) + 1"
    initials = "transform(concat(before.role, rows.role), role -> rpad(role, 1))"
    role_transitions = (
        f"zip_with({initials}, slice({initials}, 2, size(rows)), (a, b) -> a || b)"
    )
    source_row = "rows[length(replace(left(move.audit, n), 'I', ''))]"
    assigned_role = f"IF(substr(move.states, n + 2, 1) = '{USER}', 'user', 'assistant')"
    repaired_turn = f"""struct(IF(edit = 'K', {source_row}.role, {assigned_role}) AS role,
                      IF(edit = 'I', '', {source_row}.text) AS text,
                      edit AS edit,
                      IF(edit = 'I', NULL, {source_row}.turn) AS source_turn)"""
    edits = f"transform(split(move.audit, ''), (edit, n) -> {repaired_turn})"
    fault_codes = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
    return pieces.selectExpr(
        "conv_id",
        "piece",
        "n_pieces",
        f"coalesce({turn_span} - size({turn_numbers}), 0) AS gaps",
        *[
            f"regexp_count(faults, '{code}') AS {name}"
            for name, code in fault_codes.items()
        ],
        f"size(filter({role_transitions}, pair -> pair NOT IN ('su', 'ua', 'au'))) AS illegal",
        "move.cost",
        "move.audit",
        f"filter({edits}, t -> t.edit != 'D') AS turns",
    )


def _hash_conversations(batches: Batches) -> Batches:
    pieces = (
        piece for batch in batches for piece in zip(batch["conv_id"], batch["lines"])
    )
    for conv_id, conv_pieces in groupby(pieces, itemgetter(0)):
        digest = sha256()
        for i, (_, lines) in enumerate(conv_pieces):
            digest.update(b"\n" * (i > 0) + lines.as_py())
        ids = pa.array([conv_id], conv_id.type)
        yield pa.record_batch({"conv_id": ids, "digest": [digest.hexdigest()]})
