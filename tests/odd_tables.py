"""Small synthetic input tables covering the edge cases that the jobs must handle."""

import random
from datetime import datetime, timedelta, timezone
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

from corate.functions.minhash import PRIME
from corate.sources.tables import SCHEMAS

LARGEST, SMALLEST = 2**63 - 1, -(2**63)

# Daylight saving time starts two days later in the `strained` session's time zone.
START = datetime(2024, 3, 8, tzinfo=timezone.utc)

BAD_NUMBERS = [None, nan, inf, -inf]

# Deliberately malformed test data.
MALFORMED_LINES = [
    "",
    "   ",
    "1,2",
    "1;2;3",
    '"1","2","3"',
    " 1,2,3",
    "1.0,2,3",
    "1,x,3",
    ",2,3",
    "9223372036854775808,2,3",
    "١,2,3",
    "1,2 ,3",
    "1,2,",
    "1,2,NaN",
    "1,2,Infinity",
    "1,2,1e999",
    "1,2,4d",
    "1,2,0x1p2",
    "1,2,3★",
]
UNUSUAL_LINES = [
    "+3,007, 4.5 ",
    "4,5,.5e1,,",
    '5,6,2.,17,"so, so"',
    "-6,7,-1",
    "6,-7,1E1",
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def write(folder, tables):
    """Write all input tables to ``folder`` as Parquet; any missing from ``tables`` are empty."""
    for name, ddl in SCHEMAS.items():
        fields = [field.split() for field in ddl.split(", ")]
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def generate_tables(seed=1):
    rng = random.Random(seed)
    keys = _keys(rng)
    users, items = (sorted({key[axis] for key in keys}) for axis in (0, 1))

    def sample_rating():
        return rng.choice([1.0, 2.0, 2.5, 3.0, 3.0, 4.0, 4.0, 4.5, 5.0, 5.0])

    def maybe_corrupt(value, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.05 else value

    def sample_timestamp():
        return START + timedelta(hours=12 * rng.randrange(20))

    def sample_key():
        if rng.random() < 0.5:
            return rng.choice(keys)
        return maybe_corrupt(rng.choice(users), None, 9001, 9002), maybe_corrupt(
            rng.choice(items), None, 9003
        )

    def make_rating_row(user, item):
        value = (
            5.0
            if user == 3
            else maybe_corrupt(sample_rating(), -1.0, 10.0, 0.0, *BAD_NUMBERS)
        )
        return user, item, value, maybe_corrupt(sample_timestamp(), None), None

    def make_change_row(change_id):
        changed_at = sample_timestamp()
        operation = maybe_corrupt(
            rng.choice(["put", "put", "delete"]), "PUT", "delete ", "", None
        )
        received_at = changed_at + timedelta(
            hours=rng.choice([0, 0, 23.5, 24, 24.5, 200])
        )
        key = sample_key()
        value = maybe_corrupt(sample_rating(), *BAD_NUMBERS)
        return (
            change_id,
            *key,
            operation,
            value,
            maybe_corrupt(changed_at, None),
            received_at,
        )

    def make_score_row(key):
        scorer = maybe_corrupt(
            rng.choice(["a", "a", "b", "flat", "A"]), "a ", "", "é/%=~+", "7", None
        )
        value = (
            3.3
            if scorer == "flat"
            else maybe_corrupt(rng.randint(-8, 48) / 8, *BAD_NUMBERS)
        )
        return *key, value, scorer, maybe_corrupt(sample_timestamp(), None)

    def add_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 10)
        return rng.sample(rows, len(rows))

    edge_case_keys = (
        [(None, 1), (1, None), (None, None)] + [keys[0]] * 30 + rng.choices(keys, k=60)
    )
    ratings = add_duplicates([make_rating_row(*key) for key in keys + edge_case_keys])
    test_ratings = add_duplicates(
        rng.sample(ratings, 130) + [make_rating_row(*sample_key()) for _ in range(30)]
    )
    changes = [make_change_row(change_id) for change_id in range(200)]
    changes += [
        (900, 1, 300, "delete", None, START, START),
        (901, 77, 78, "put", 2.0, START, START),
    ]
    changes += [
        (910 + item, 9005, item, "put", sample_rating(), START, START)
        for item in range(5)
    ]
    listed_pairs = [(sample_key()[1], sample_key()[1]) for _ in range(90)]
    listed_pairs = add_duplicates(
        listed_pairs + [(100, 101), (101, 100), (5, 5), (9003, 9004), (201, 200)]
    )
    requests = [
        (n, *sample_key(), maybe_corrupt(sample_timestamp(), None)) for n in range(150)
    ]
    requests += [(n, None, 0, START) for n in range(150, 170)]
    return {
        "ratings": ratings,
        "test_ratings": test_ratings,
        "listed_pairs": listed_pairs,
        "rating_changes": add_duplicates(changes),
        "score_requests": add_duplicates(requests),
        "logged_scores": add_duplicates(
            [make_score_row(row[:2]) for row in test_ratings * 4 + ratings[:60]]
        ),
        "rating_lines": _generate_archive(
            rng, [row[:3] for row in ratings], has_header=True
        ),
        "test_lines": _generate_archive(
            rng, [row[:3] for row in test_ratings], has_header=True
        ),
        "pair_lines": _generate_archive(rng, listed_pairs, has_header=False),
    }


def _keys(rng):
    users = [*range(45), -5, PRIME + 2, LARGEST, SMALLEST]
    items = [*range(30), -9, 2**40, LARGEST, SMALLEST]
    keys = [
        (user, item) for user in users for item in rng.sample(items, rng.randint(1, 9))
    ]
    keys += [
        (user, 0) for user in users + list(range(500, 530))
    ]  # hot key: item rated by all users
    keys += [(user, 1) for user in users[::2]]
    keys += [
        (1, item) for item in items + list(range(300, 315))
    ]  # hot key: user who rated all items
    keys += [(2, item) for item in items[::2]]
    keys += [(user, item) for item in range(320, 400) for user in (1, 1000 + item)]
    keys += [(2000 + item // 3, item) for item in range(320, 345)]
    keys += [
        (user, item) for item in range(400, 420) for user in (1, 900 + item, 901 + item)
    ]
    keys += [
        (1 + PRIME, 420)
    ]  # same LSH buckets as the items above, but no shared users
    keys += [
        (user, item) for user in range(4, 10) for item in range(100, 114)
    ]  # identical user sets
    keys += [
        (600 + n + k, 200 + n) for n in range(25) for k in range(4)
    ]  # chain of overlapping user sets
    keys += [
        (user, item) for user in (700, 701) for item in (700, 701, 702)
    ]  # isolated component
    keys += [
        (800, 800),
        (800 + PRIME, 801),
    ]  # MinHash signature collision with no shared users
    return sorted(set(keys))


def _generate_archive(rng, rows, has_header):
    """Generate file lines with gaps in line numbers, repeated headers and one missing header."""
    lines = [",".join(map(str, row)) for row in rows] + MALFORMED_LINES + UNUSUAL_LINES
    rng.shuffle(lines)
    first_lines = {-1: "user,item,rating", 2: "\ufeff8,9,1.0", 3: "8,9,1.0", 2**40: ""}
    archive = []
    for offset, (file_id, first_line) in enumerate(first_lines.items()):
        body = lines[offset :: len(first_lines)]
        file_lines = (
            [first_line, *body, *first_lines.values()]
            if has_header or file_id == 2
            else body
        )
        archive += [(file_id, 3 * n - 4, line) for n, line in enumerate(file_lines)]
    return rng.sample(archive, len(archive))
