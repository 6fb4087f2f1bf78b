"""Test WARC reading, writing and revisit resolution. All URLs and records are synthetic."""

import gzip
import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql.functions import col, expr, isnull, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from corate.llm.queries import restored_revisits
from corate.llm.revisits import (
    MISMATCH,
    NO_RESPONSE,
    RESOLVED,
    UNVERIFIABLE,
    resolve_revisits,
    with_payloads,
)
from corate.llm.urls import canonical_url
from corate.llm.warc import RECORD_SCHEMA, fetch_payloads, read_warc, write_warc
from tests.support import make_df, collect_sorted_rows

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def make_record(record_id, url, day, status, headers=None, **overrides):
    return {
        "record_id": record_id,
        "warc_type": "revisit" if status == 304 else "response",
        "target_uri": url,
        "warc_date": None if day is None else START + timedelta(days=day),
        "status": status,
        "headers": None if headers is None else list(headers.items()),
    } | overrides


def make_records_df(spark, rows):
    schema = StructType.fromDDL(RECORD_SCHEMA)
    df = spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )
    return df.selectExpr(
        "*", "1 AS url", "2 AS outcome", "3 AS response", "4 AS _range"
    )


def make_warc_record(fields, block, length=None):
    lines = ["WARC/1.1", *fields, f"Content-Length: {length or len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n" * (length is None)


def test_canonical_urls(spark):
    expected = {
        "HTTP://User:pw@Example.COM.:80": "http://example.com/",
        "<https://example.com:443/a/./b/../C?z=1&utm_source=x&&a=2#top>": (
            "https://example.com/a/C?a=2&z=1"
        ),
        "https://example.com:80/%7euser/%2f%zz?gclid=1": "https://example.com:80/~user/%2F%zz",
        "http://[::1]:8080/a/b/..": "http://[::1]:8080/a/",
        "http://example.com/../a//b/": "http://example.com/a//b/",
        " dns:example.com ": "dns:example.com",
        "": "",
        None: None,
    }
    urls_df = make_df(spark, [(url,) for url in expected], "url string")
    assert dict(urls_df.select("url", canonical_url(col("url"))).collect()) == expected


def test_etag_last_modified_and_digest_determine_revisit_outcome(spark):
    monday = {"Last-Modified": "Mon"}
    tuesday = {"last-modified": "Tue"}
    cases = [
        ({"ETag": '"a"'}, {"etag": ' "a" '}, None, RESOLVED),
        ({"ETag": '"a"'}, {"ETag": 'W/"a"'}, None, RESOLVED),
        ({"ETag": 'W/"a"'}, {"ETag": '"a"'}, None, MISMATCH),
        ({"ETag": '"a"'} | monday, {"ETag": '"b"'} | monday, None, MISMATCH),
        ({"ETag": '"a"'} | monday, {"ETag": '"a"'} | tuesday, None, RESOLVED),
        (monday, {"ETag": '"a"'} | monday, None, RESOLVED),
        (monday, tuesday, None, MISMATCH),
        (monday, {"ETag": '"a"'}, None, UNVERIFIABLE),
        (monday, {"ETag": '"a"'}, "sha1:A", RESOLVED),
        (monday, monday, "sha1:B", MISMATCH),
        (None, None, None, RESOLVED),
    ]
    rows = []
    for n, (response_headers, revisit_headers, digest, _) in enumerate(cases):
        rows.append(
            make_record(
                f"full {n}", f"http://example.com/{n}", 0, 200, response_headers
            )
        )
        rows[-1]["payload_digest"] = "sha1:A"
        rows.append(
            make_record(f"{n:02}", f"HTTP://example.com/{n}#x", 1, 304, revisit_headers)
        )
        rows[-1]["payload_digest"] = digest
    outcomes = collect_sorted_rows(
        resolve_revisits(make_records_df(spark, rows)).select("record_id", "outcome")
    )
    assert [outcome for _, outcome in outcomes] == [case[-1] for case in cases]


def test_skewed_url_resolves_to_latest_prior_response_across_range_partitions(strained):
    rng = random.Random(0)
    urls = ["http://example.com/hot"] * 8 + [
        "http://example.com/a",
        "http://example.com/z",
        None,
    ]
    rows = [
        make_record(
            f"{n:03}",
            rng.choice(urls),
            rng.choice([None, *range(40)]),
            rng.choice([200, 206, 404] + [304] * 30),
            truncated=rng.choice([None] * 5 + ["length"]),
        )
        for n in range(400)
    ]
    rows += rows[:30]

    def find_latest_response(revisit):
        prior_responses = [
            (row["warc_date"], row["record_id"])
            for row in rows
            if row["status"] == 200 and not row["truncated"]
            if row["target_uri"] and row["target_uri"] == revisit["target_uri"]
            if row["warc_date"]
            and revisit["warc_date"]
            and row["warc_date"] < revisit["warc_date"]
        ]
        return (
            (max(prior_responses)[1], RESOLVED)
            if prior_responses
            else (None, NO_RESPONSE)
        )

    result_df = resolve_revisits(make_records_df(strained, rows)).select(
        "record_id", "response_id", "outcome"
    )
    expected = [
        (row["record_id"], *find_latest_response(row))
        for row in rows
        if row["status"] == 304
    ]
    assert collect_sorted_rows(result_df) == sorted(expected)


def test_merges_headers_and_restores_payloads_from_warc_files(spark, tmp_path):
    target = "WARC-Target-URI: http://example.com/"
    response = make_warc_record(
        [
            "WARC-Type: response",
            "WARC-Record-ID: <1>",
            "WARC-Date: 2024-01-01T00:00:00Z",
            target,
        ],
        b'HTTP/1.1 200 OK\r\nETag: "v1"\r\nContent-Length: 12\r\nVary: a,\r\n b\r\n'
        b"Link: <old1>\r\nLink: <old2>\r\n\r\nWARC/1.1\r\n\r\n",
    )
    revisit = make_warc_record(
        [
            "WARC-Type: revisit",
            "WARC-Record-ID: <2>",
            "WARC-Date: 2024-02-01T00:00:00Z",
            target,
        ],
        b'HTTP/1.1 304 Not Modified\r\netag: "v1"\r\nContent-Length: 0\r\nLINK: <new>\r\n'
        b"Connection: close, X-Hop\r\nX-Hop: 1\r\nAge: 5\r\n\r\n",
    )
    # Intentionally corrupt: garbage bytes between records, an invalid date and a truncated file.
    corrupt_record = b"junk\n" + make_warc_record(
        ["WARC-Record-ID: <3>", "WARC-Date: ?"], b"cut", length=99
    )
    (tmp_path / "first crawl.warc").write_bytes(response)
    (tmp_path / "second.warc.gz").write_bytes(
        gzip.compress(revisit) + gzip.compress(corrupt_record)
    )

    records_df = read_warc(spark, str(tmp_path))
    assert (
        records_df.dtypes
        == make_records_df(spark, []).dtypes[: len(records_df.columns)]
    )
    assert collect_sorted_rows(
        records_df.select("record_id", "status", "truncated", isnull("warc_date"))
    ) == [
        ("<1>", 200, None, False),
        ("<2>", 304, None, False),
        ("<3>", None, "unspecified", True),
    ]
    (resolved,) = with_payloads(resolve_revisits(records_df), records_df).collect()
    assert (resolved.response_id, resolved.payload) == ("<1>", b"WARC/1.1\r\n\r\n")
    assert list(map(tuple, resolved.headers)) == [
        ("Content-Length", "12"),
        ("Vary", "a, b"),
        ("etag", '"v1"'),
        ("LINK", "<new>"),
        ("Age", "5"),
    ]


def make_fetch_record(number, warc_type, digest, http_response, path="a"):
    fields = [
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: <{number}>",
        f"WARC-Payload-Digest: {digest}",
    ]
    fields.append(f"WARC-Date: 2024-01-0{number}T00:00:00Z")
    return make_warc_record(
        [*fields, f"WARC-Target-URI: http://example.com/{path}"], http_response
    )


def test_query_restores_large_payload_and_ignores_digest_of_304_body(spark, tmp_path):
    page = b"long " * 4_000_000
    not_modified = b'HTTP/1.1 304 Not Modified\r\nETag: "v"\r\n\r\n'
    empty_digest = "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    records = [
        make_fetch_record(
            1, "response", "sha1:PAGE", b'HTTP/1.1 200 OK\r\nETag: "v"\r\n\r\n' + page
        ),
        make_fetch_record(2, "response", empty_digest, not_modified),
        make_fetch_record(3, "response", "other:OWN", not_modified),
        make_fetch_record(4, "revisit", empty_digest, not_modified),
        make_fetch_record(5, "revisit", "sha1:OTHER", not_modified),
        make_fetch_record(6, "revisit", "sha1:PAGE", not_modified, path="b"),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    result_df = restored_revisits(spark, str(tmp_path))
    assert collect_sorted_rows(
        result_df.selectExpr("record_id", "outcome", "length(payload)")
    ) == [
        *[(f"<{n}>", RESOLVED, len(page)) for n in (2, 3, 4)],
        ("<5>", MISMATCH, None),
        ("<6>", NO_RESPONSE, None),
    ]


def test_corrupt_file_yields_truncated_record_and_preserves_earlier_records(
    spark, tmp_path
):
    def make_noise_record(record_id, length=None):
        return make_warc_record([f"WARC-Record-ID: {record_id}"], noise + b"\n", length)

    # All of these files are intentionally corrupt.
    noise = random.Random(0).randbytes(3_000)
    files = {
        "cut.warc.gz": gzip.compress(make_noise_record("a1"))
        + gzip.compress(make_noise_record("a2"))[:1_500],
        "cut whole.warc.gz": gzip.compress(
            make_noise_record("b1") + make_noise_record("b2", 9_000) + noise[::-1]
        )[:-900],
        "junk.warc.gz": gzip.compress(make_noise_record("c1")) + b"no gzip",
        "length.warc": make_noise_record("d1")
        + make_noise_record("d2", length=10**30)
        + make_noise_record("d3"),
        "head.warc": make_noise_record("e1") + make_noise_record("e2")[:34],
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    records_df = read_warc(spark, str(tmp_path)).selectExpr(
        "record_id", "truncated IS NOT NULL"
    )
    assert collect_sorted_rows(records_df) == [
        (name, "2" in name) for name in "a1 a2 b1 b2 c1 d1 d2 d3 e1 e2".split()
    ]
    fetched_df = fetch_payloads(read_warc(spark, str(tmp_path), payloads=False))
    assert collect_sorted_rows(fetched_df) == collect_sorted_rows(
        read_warc(spark, str(tmp_path))
    )


def test_skewed_payload_fetches_are_distributed_across_tasks(strained, tmp_path):
    pages = [
        make_warc_record([f"WARC-Record-ID: {name}"], name.encode())
        for name in ("cold", "hot")
    ]
    (tmp_path / "crawl.warc").write_bytes(b"".join(pages))
    hot_record_df = read_warc(strained, str(tmp_path), payloads=False).where(
        "record_id = 'hot'"
    )
    revisits_df = hot_record_df.selectExpr(
        "explode(sequence(0, 4000)) AS record_id", "payload_at"
    )
    revisits_df = revisits_df.withColumn(
        "payload_at", expr("IF(record_id = 0, NULL, payload_at)")
    )
    fetched_df = fetch_payloads(revisits_df).selectExpr(
        "string(payload)", "spark_partition_id() AS task"
    )
    assert collect_sorted_rows(fetched_df.groupBy("payload").count()) == [
        (None, 1),
        ("hot", 4000),
    ]
    assert (
        max(n for _, n in collect_sorted_rows(fetched_df.groupBy("task").count()))
        < 2000
    )


def test_records_round_trip_in_non_utc_session(strained, tmp_path):
    payloads = [
        b"",
        bytes(range(256)),
        b"\r\n\r\nWARC/1.1\r\n\r\n",
        b"long " * 1_000_000,
    ]
    headers = {"ETag": '"caf\u00e9"', "Link": "<a:b>"}
    # Both timestamps are 01:30 in the session time zone because of the DST transition.
    dates = [datetime(2024, 11, 3, hour, 30, 0, 250, timezone.utc) for hour in (8, 9)]
    rows = [
        make_record(f"<{n}>", "http://example.com/\u6587", 0, 200, headers)
        | {"payload": payload, "warc_date": dates[n % 2], "payload_digest": f"sha1:{n}"}
        for n, payload in enumerate(payloads)
    ]
    rows += [
        rows[1],
        rows[0] | {"truncated": "length", "profile": "made-up", "warc_date": None},
    ]
    input_df = make_records_df(strained, rows).withColumn("block", lit(1))
    write_warc(input_df.repartition(3), f"{tmp_path}/crawl")
    records_df = read_warc(strained, f"{tmp_path}/crawl")
    assert (
        records_df.count() == len(rows)
        and records_df.exceptAll(input_df.select(*records_df.columns)).isEmpty()
    )


def test_write_prevents_crlf_injection(spark, tmp_path):
    headers = {"X-Note": "\u6587\r\n\r\nbody", "X-Null": None}
    malicious_record = make_record(
        "<1>", "http://example.com/\r\nContent-Length: 0", 0, 200, headers
    )
    write_warc(
        make_records_df(spark, [malicious_record | {"payload": b"page"}, {}]),
        f"{tmp_path}/crawl",
    )
    records_df = read_warc(spark, f"{tmp_path}/crawl").select(
        "target_uri", "headers", "payload"
    )
    assert collect_sorted_rows(records_df) == [
        (None, [], b""),
        ("http://example.com/ Content-Length: 0", [("X-Note", "? body")], b"page"),
    ]


def test_writing_empty_table_produces_crawl_without_revisits(spark, tmp_path):
    write_warc(make_records_df(spark, []), f"{tmp_path}/crawl")
    assert restored_revisits(spark, f"{tmp_path}/crawl").count() == 0


def test_empty_table_and_all_null_records(spark):
    assert resolve_revisits(make_records_df(spark, [])).count() == 0
    assert resolve_revisits(make_records_df(spark, [{}])).count() == 0
