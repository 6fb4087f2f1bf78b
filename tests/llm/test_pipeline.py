"""End-to-end pipeline tests with injected data quality issues. The "toxic" marker words are made up."""

import os

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOCS,
    documents,
    sort_nulls_first,
    generate_words,
)
from tests.support import make_df, get_python_operators, collect_sorted_rows

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
FOOTER = "A footer that several documents share"
QUESTION = "Which of the following twelve words was never part of any real benchmark?"


def add_metadata(rows):
    return [
        (doc_id, text, None, "web", text and len(text) or None) for doc_id, text in rows
    ]


def write_tables(spark, data_dir, rows, labels, items):
    tables = {
        "documents": documents(spark, add_metadata(rows), DOCS_SCHEMA),
        "labels": make_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": make_df(spark, items, "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(data_dir / f"{name}.parquet"))


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_removes_each_injected_issue_and_retains_clean_documents(spark, tmp_path):
    clean_texts = {n: " ".join(generate_words(n, 50)) for n in range(150)}
    clean_texts[160] = " ".join(f"n{n % 5_003}" for n in range(100_000))
    toxic_rows = [
        (n, " ".join(generate_words(n, 40)) + " zorble w1 grumph")
        for n in range(200, 260)
    ]
    texts_with_footer = {n: f"{clean_texts[n]}\n{FOOTER}" for n in (10, 11, 12)}
    duplicate_rows = [
        (300, clean_texts[20].upper().replace(" ", "  ")),
        (301, clean_texts[21]),
    ]
    contaminated_rows = [
        (302, f"{' '.join(generate_words(302, 60))} {QUESTION.upper()} w1 w2")
    ]
    rows = [
        *(clean_texts | texts_with_footer).items(),
        *toxic_rows,
        *duplicate_rows,
        *contaminated_rows,
        *EDGE_CASE_DOCS,
    ]
    labels = [(n, n // 200) for n in range(50, 240) if n != 160]
    write_tables(spark, tmp_path, rows, labels, [(1, QUESTION)])

    retained_rows = {
        *(clean_texts | {12: texts_with_footer[12]}).items(),
        *EDGE_CASE_DOCS,
    } - set(EDGE_CASE_DOCS[1:3])
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    encoded = [
        (doc_id, tokenizer.encode(text or "").ids, text or "")
        for doc_id, text in retained_rows
    ]
    expected = sort_nulls_first(
        (doc_id, ids, len(ids), text) for doc_id, ids, text in encoded
    )
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == expected


def test_line_removal_preserves_schema_and_updates_n_chars(spark):
    docs_df = documents(
        spark, add_metadata([(n, f"é{n}\n{FOOTER}") for n in range(3)]), DOCS_SCHEMA
    )
    deduplicated_df = corpus_pipeline.remove_repeated_lines(spark, docs_df, "unused")
    expected = add_metadata([(0, "é0"), (1, "é1"), (2, f"é2\n{FOOTER}")])
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df) == [
        (*row, *CONFLICTING_COLUMN_NAMES) for row in expected
    ]


def test_tokenize_stage_uses_single_python_operator(spark):
    tokens_df = corpus_pipeline.tokenize(
        spark, documents(spark, [(1, " the the")]), "unused"
    )
    assert get_python_operators(tokens_df) == ["ArrowEvalPython"]
    assert collect_sorted_rows(tokens_df.drop("token_ids")) == [(1, 2, " the the")]
