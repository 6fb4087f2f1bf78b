"""Synthetic documents and reference implementations shared by the corpus operator tests."""

import random
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from xxhash import xxh64_intdigest

from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "doc_key",
    "checksum",
    "row",
    "score",
    "size",
    "word",
    "lines",
    "fingerprint",
    "a.b",
]

# Synthetic edge cases: null and blank text, null IDs, a duplicate ID and a duplicate row.
EDGE_CASE_DOCS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\v\f"),
    (903, "ÉCOLE İstanbul ΟΔΟΣ 漢字 🙂\x00 a\x1fb"),
    (None, "A text that has no id at all"),
    (None, "Another text without an id"),
    (904, "One of two texts with this id"),
    (904, "The other text with this id"),
    (905, "This row is there twice over"),
    (905, "This row is there twice over"),
    (-(2**63), "One"),
]


def generate_words(seed, n_words):
    rng = random.Random(seed)
    return [f"w{int(rng.paretovariate(0.25)) % 3_000}" for _ in range(n_words)]


def documents(spark, rows, schema=DOCS_SCHEMA):
    """Build a DataFrame with extra columns that have conflicting names, each set to its name."""
    extra_cols = [f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    return make_df(spark, rows, schema).selectExpr("*", *extra_cols)


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def sort_nulls_first(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(data_dir, statement) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def reference_tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def simhash(text):
    words = reference_tokenize(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def group_near_duplicates(fingerprints, max_distance=3):
    """Map each fingerprint to its connected component under a Hamming distance threshold."""
    groups = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for a, b in combinations(list(groups), 2):
        if ((a ^ b) % 2**64).bit_count() <= max_distance and groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return groups


def reference_line_dedup(rows):
    """Deduplicate lines across (doc_id, text) rows and return (doc_id, text, n_lines, n_dropped)."""

    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 20
            or len(doc_ids) < 3
            or doc_id == max(doc_ids - {None})
        )

    result = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        result.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return result


def reference_window_matches(rows, items):
    """Return (doc_id, item_id, similarity) where an item-sized window has similarity >= 0.8."""

    def split_words(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    @cache
    def get_shingles(text):
        words = split_words(text)
        return [
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        ]

    def compute_similarity(window, item_counts, doc_size):
        positions = [i for i, shingle in enumerate(window) if shingle in item_counts]
        n_covered = len({i + offset for i in positions for offset in range(5)})
        overlap = n_covered * (Counter(window) & item_counts).total() / len(positions)
        return overlap / (
            item_counts.total() + min(item_counts.total(), doc_size) + 8 - overlap
        )

    shingled_items = [
        (item_id, Counter(get_shingles(text))) for item_id, text in set(items)
    ]
    matches = []
    for doc_id, text in set(rows):
        shingles = get_shingles(text)
        for item_id, item_counts in shingled_items:
            windows = [
                shingles[i : i + item_counts.total()]
                for i, first in enumerate(shingles)
                if first in item_counts
            ]
            best_score = max(
                (
                    compute_similarity(window, item_counts, len(shingles))
                    for window in windows
                ),
                default=0,
            )
            matches += [(doc_id, item_id, best_score)] * (best_score >= 0.8)
    return sort_nulls_first(matches)
