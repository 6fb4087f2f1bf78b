"""Test benchmark decontamination against a brute-force comparison of all windows and items."""

import pytest
from pytest import approx

from corate.llm.bloom import FILTER_BITS
from corate.llm.corpus import read_table
from corate.llm.decontamination import (
    INDEX_BROADCAST_ROWS,
    MatchSettings,
    find_benchmark_matches,
    contamination_report,
    decontaminate,
)
from corate.llm.queries import benchmark_contamination
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOCS,
    reference_window_matches,
    documents,
    sort_nulls_first,
    generate_words,
    read_table_rows,
)
from tests.support import make_df, collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def make_distinct_words(prefix, n_words):
    return [f"{prefix}{n}" for n in range(n_words)]


def test_query_matches_brute_force(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = reference_window_matches(
        docs, read_table_rows(sample_dir, "benchmark", "item_id", "text")
    )
    report = collect_sorted_rows(benchmark_contamination(spark, sample_dir))
    assert len(report) == len(docs) and expected
    assert [(row[0], row[3], row[4]) for row in report if row[1]] == expected


def test_handles_edits_repeats_passage_boundaries_and_edge_cases_without_broadcast(
    spark,
):
    session = spark.newSession()
    session.conf.set(INDEX_BROADCAST_ROWS.key, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    long = make_distinct_words("l", 60)
    short = make_distinct_words("s", 5)
    huge = make_distinct_words("h", 700)
    repetitive = ["one", "two", "three"] * 8
    items = [
        (n, " ".join(words))
        for n, words in enumerate([long, short, repetitive, huge, ["w1"]])
    ]
    items += [items[0], (None, items[1][1]), (5, None), (6, "")]
    passages = [
        [word.upper() + ",\n" for word in long],
        long[:30] + ["changed"] + long[31:],
        long[:20] + ["changed"] + long[21:40] + ["changed"] + long[41:],
        long[:55],
        long[:40],
        long[30:] + long[:30],
        short,
        repetitive[:-1],
        repetitive[:9],
        repetitive * 40,
        huge[:350] + huge[351:],
    ]
    rows = [
        (n, " ".join(generate_words(n, 30) + passage + generate_words(-n, 9)))
        for n, passage in enumerate(passages)
    ]
    rows += [
        (offset, " ".join(generate_words(offset, offset) + long))
        for offset in (650, 695, 696, 697)
    ]
    rows += [(21, " ".join(generate_words(21, 100_000) + long)), (22, "W1!")]
    rows += [
        (20, " ".join(long[:50])),
        (None, " ".join(long)),
        rows[0],
        *EDGE_CASE_DOCS,
    ]

    matches_df = find_benchmark_matches(
        documents(session, rows), make_df(session, items, ITEMS_SCHEMA)
    )
    expected = [
        (doc_id, item_id, approx(similarity))
        for doc_id, item_id, similarity in reference_window_matches(rows, items)
    ]
    assert (
        collect_sorted_rows(matches_df.select("doc_id", "item_id", "similarity"))
        == expected
    )
    assert {4, 8}.isdisjoint(row[0] for row in expected) and len(expected) == 18
    assert [row[0] for row in expected if row[1] == 4] == [22]


def test_very_short_items_remove_only_whole_document_matches(spark, larger_sample_dir):
    docs = read_table_rows(larger_sample_dir, "documents", "doc_id", "text")
    items = read_table_rows(larger_sample_dir, "benchmark", "item_id", "text")
    clean_ids = {doc_id for doc_id, _ in docs} - {
        row[0] for row in reference_window_matches(docs, items)
    }
    benchmark_df = make_df(spark, [*items, (-1, "A."), (-2, "Yes")], ITEMS_SCHEMA)
    retained_df = decontaminate(
        documents(spark, [*docs, (-1, "yes!"), (-2, "Yes, it is")]), benchmark_df
    )
    assert {
        doc_id for (doc_id,) in retained_df.select("doc_id").collect()
    } == clean_ids | {-2}


def test_recall_after_one_word_edit_is_high_regardless_of_bloom_filter_saturation(
    spark, larger_sample_dir
):
    rows = []
    for item_id, text in read_table_rows(
        larger_sample_dir, "benchmark", "item_id", "text"
    ):
        words = text.split()
        words[len(words) // 2] = "changed"
        rows.append(
            (
                item_id,
                " ".join(
                    generate_words(item_id, 40) + words + generate_words(-item_id, 40)
                ),
            )
        )

    def collect_matches(filter_bits):
        session = spark.newSession()
        session.conf.set(FILTER_BITS.key, str(filter_bits))
        benchmark_df = read_table(session, larger_sample_dir, "benchmark")
        return collect_sorted_rows(
            find_benchmark_matches(documents(session, rows), benchmark_df)
        )

    matches = collect_matches(FILTER_BITS.default)
    assert matches == collect_matches(1) and len(matches) >= 0.9 * len(rows)


def test_detects_short_items_and_unsegmented_scripts(spark):
    # These items and documents are synthetic.
    chinese = "小明有三个苹果和五个橙子，他把一半送给了朋友，还剩下多少水果"
    thai = "แมวสีดำนอนอยู่บนโต๊ะ"
    items = [(1, "Name three moons."), (2, chinese), (3, thai), (4, "ねこ"), (5, "?!")]
    rows = [
        (1, "Now NAME three\nmoons, name three moons"),
        (2, "name three moons"),
        (3, "name three large moons or three moons name"),
        (4, f"请问{chinese}呢"),
        (5, f"请问{chinese[:-1]}梨呢"),
        (6, f"มี{thai}ไม้"),
        (7, "くろいねこがいる"),
        (8, "name three"),
    ]
    report_df = contamination_report(
        documents(spark, rows), make_df(spark, items, ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(report_df.drop("n_items")) == [
        (1, False, None, 0.0, None, 1),
        (2, True, 1, 1.0, 0, 1),
        (3, False, None, 0.0, None, 0),
        (4, True, 2, 1.0, 2, 0),
        (5, True, 2, approx(27 / 29), 2, 0),
        (6, True, 3, 1.0, 1, 0),
        (7, False, None, 0.0, None, 1),
        (8, False, None, 0.0, None, 0),
    ]


def test_radius_limits_candidates(spark):
    item = make_distinct_words("w", 60)
    rows = [
        (1, " ".join(["x", "y"] + item)),
        (2, " ".join(item[:30] + ["changed"] + item[31:])),
    ]
    benchmark_df = make_df(spark, [(9, " ".join(item))], ITEMS_SCHEMA)
    report_df = contamination_report(
        documents(spark, rows), benchmark_df, MatchSettings(radius=0)
    )
    assert collect_sorted_rows(report_df) == [
        (1, True, 1, 9, 1.0, 2, 0),
        (2, False, 0, None, 0.0, None, 0),
    ]


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a b c d e f")]), (EDGE_CASE_DOCS, [])]
)
def test_empty_tables(spark, rows, items):
    retained_df = decontaminate(
        documents(spark, rows), make_df(spark, items, ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(retained_df) == [
        (*row, *CONFLICTING_COLUMN_NAMES) for row in sort_nulls_first(rows)
    ]
