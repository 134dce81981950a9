"""Pages, landing, pulls and exports. The corrupt bodies and the token are made up for the tests."""

import io
import json
import random
import urllib.request
from datetime import datetime, timedelta
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from curbside.schema import FIELDS
from curbside.sources.csv_export import export_csv, read_export
from curbside.sources.cursor import CursorStore
from curbside.sources.landing import write_landing, read_landing
from curbside.sources.page_audit import describe_pages, schema_drift
from curbside.sources.page_files import read_page_files
from curbside.sources.pages import explode_records, explode_json_records
from curbside.sources.pull import pull_after, pull_pages
from curbside.sources.remote import Endpoint, PageRequest, fetch_pages
from curbside.sources.strict_json import parse_strict_json
from curbside.storage.outputs import VersionedOutput
from tests.support import (
    assert_same_rows,
    at,
    make_dataframe,
    page,
    make_raw_record,
    make_fake_api,
    request,
    collect_rows,
)

INVALID_JSON_BODIES = [
    *[
        None,
        "",
        " ",
        "<html>",
        "[{}",
        "[{}]]",
        "[{}] x",
        "[{}],[{}]",
        "[{}] // note",
        "\ufeff[{}]",
    ],
    *["[{},]", "[{'a': 1}]", "[{1: 2}]", '[{"a": "\t"}]', '[{"a": "\\x"}]'],
    *['[{"a": NaN}]', '[{"a": 01}]', '[{"a": 1.}]', '[{"a": -}]', '[{"a": 1 2}]'],
]
RESPONSE_SHAPES = {
    '[{"a": 1}, 5, null, "{}", [{}], {}]': ("list", 2, 4),
    '{"rows": [{}], "data": [{}, {}], "results": []}': ("results", 0, 0),
    '{"results": null, "data": {"a": 1}, "rows": [{}]}': ("rows", 1, 0),
    '{"Results": [{}], "data": "[{}]"}': ("no_list", 0, 0),
    ' [{"status": "a", "status": "b"}]\n': ("list", 1, 0),
    "null": ("no_list", 0, 0),
    "12": ("no_list", 0, 0),
    '{"rows": 1, "rows": [{}]}': ("rows", 1, 0),
    **dict.fromkeys(INVALID_JSON_BODIES, ("invalid", 0, 0)),
}


def make_api_pages_df(spark, bodies, run_id=1):
    return make_dataframe(
        spark,
        "api_pages",
        [page(page_id, run_id, body) for page_id, body in enumerate(bodies)],
    )


def read_landed_lines(folder):
    paths = Path(folder).glob("ingest_date=*/run_id=*/part-*")
    return [line for path in paths for line in path.read_text().splitlines()]


def test_only_strictly_valid_json_bodies_yield_records(spark):
    pages = make_api_pages_df(spark, RESPONSE_SHAPES)
    summary_df = describe_pages(pages).select("body", "shape", "records", "skipped")
    assert_same_rows(
        summary_df, [(body, *shape) for body, shape in RESPONSE_SHAPES.items()]
    )
    expected_counts = [
        (page_id, record_count)
        for page_id, (_, record_count, _) in enumerate(RESPONSE_SHAPES.values())
        if record_count
    ]
    assert_same_rows(explode_records(pages).groupBy("page_id").count(), expected_counts)
    assert_same_rows(
        explode_json_records(pages).groupBy("page_id").count(), expected_counts
    )


def test_exploding_and_landing_preserve_raw_values(spark, tmp_path):
    body = r"""[7, {"unique_key": 12345678901234567890123456789012345678901.50, "latitude": 0.0, "longitude": -4.070E+1,
        "incident_zip": -0, "status": true, "agency": [1.10, "2"], "Borough": "x", "geo": {"borough": "y"},
        "descriptor": " \"1.0\" \\ 2 é\n", "agency_name": null, "complaint_type": ""}]"""
    expected = {
        **dict.fromkeys(FIELDS),
        "position": 1,
        "unique_key": "12345678901234567890123456789012345678901.50",
        "latitude": "0.0",
        "longitude": "-4.070E+1",
        "incident_zip": "-0",
        "status": "true",
        "agency": '[1.10,"2"]',
        "descriptor": ' "1.0" \\ 2 é\n',
        "complaint_type": "",
    }
    pages = make_api_pages_df(spark, [body])
    write_landing(explode_json_records(pages), str(tmp_path))
    for records in (explode_records(pages), read_landing(spark, str(tmp_path))):
        assert records.select(*expected).first().asDict() == expected
    assert [json.loads(line)["record"] for line in read_landed_lines(tmp_path)] == [
        json.loads(body)[1]
    ]


def test_explode_records_handles_full_size_page(spark):
    body = json.dumps(
        [{"unique_key": key, "descriptor": 'say "x" ' * 5} for key in range(50_000)]
    )
    totals = explode_records(make_api_pages_df(spark, [body])).selectExpr(
        "count(*)", "sum(bigint(unique_key))"
    )
    assert collect_rows(totals) == [(50_000, sum(range(50_000)))]


def test_oversized_corrupt_body_is_classified_as_invalid(spark):
    pages = make_api_pages_df(spark, ["[{}]", "<p>"]).withColumn(
        "body", F.expr("repeat(body, IF(page_id = 0, 1, 23000000))")
    )
    assert_same_rows(
        describe_pages(pages).select("shape", "records"), [("list", 1), ("invalid", 0)]
    )
    assert explode_records(pages).count() == explode_json_records(pages).count() == 1


def test_valid_pages_exceeding_fast_parser_limits_keep_all_records(spark, tmp_path):
    long_text = "x" * 20_000_001
    long_number = "9" * 1200
    nested_array = "[" * 1100 + "]" * 1100
    members = [
        f'"agency": "{long_text}"',
        f'"{"n" * 60_000}": 1',
        f'"agency": {nested_array}',
        f'"agency": {long_number}',
    ]
    pages = make_api_pages_df(
        spark,
        [
            f'{{"data": [{{"unique_key": 1.0}}, null, {{{member}}}]}}'
            for member in members
        ],
    )
    assert_same_rows(
        describe_pages(pages).select("shape", "records", "skipped"),
        [("data", 2, 1)] * 4,
    )
    agency_types = (
        schema_drift(pages)
        .filter("member = 'agency'")
        .select("json_type", "run_records")
    )
    assert_same_rows(agency_types, [("string", 8), ("list", 8), ("number", 8)])

    write_landing(explode_json_records(pages), str(tmp_path))
    expected = [(page_id, 0, "1.0", None) for page_id in range(4)]
    expected += [
        (page_id, 2, None, agency)
        for page_id, agency in enumerate([long_text, None, nested_array, long_number])
    ]
    for records in (explode_records(pages), read_landing(spark, str(tmp_path))):
        assert set(
            collect_rows(records.select("page_id", "position", "unique_key", "agency"))
        ) == set(expected)
    assert any("n" * 60_000 in line for line in read_landed_lines(tmp_path))


def test_strict_parser_matches_fast_parser(spark):
    parsed_df = make_api_pages_df(spark, RESPONSE_SHAPES).select(
        "body", parse_strict_json(F.col("body")).alias("page")
    )
    for body, parsed_page in parsed_df.collect():
        elements = parsed_page.elements if parsed_page else []
        skipped = elements.count(None)
        assert (
            parsed_page.shape if parsed_page else "invalid",
            len(elements) - skipped,
            skipped,
        ) == RESPONSE_SHAPES[body]


def test_landing_appends_different_record_at_existing_position(spark, tmp_path):
    for keys in ([1, 3], [1, 2, 3], [1, 2, 3]):
        write_landing(
            explode_json_records(
                make_api_pages_df(
                    spark, [json.dumps([{"unique_key": key} for key in keys])]
                )
            ),
            str(tmp_path),
        )
    landed_df = read_landing(spark, str(tmp_path)).select("position", "unique_key")
    assert_same_rows(landed_df, [(0, "1"), (1, "3"), (1, "2"), (2, "3")])


def test_landing_appends_only_new_records(spark, tmp_path):
    first_page = page(1, 1, "[{}, {}]")
    second_page = page(2, 1, "[{}]")
    same_day_page = {**first_page, "page_id": 3, "run_id": 2}
    for pages, expected_count in [
        ([first_page], 2),
        ([first_page], 2),
        ([first_page, second_page], 3),
        ([same_day_page], 5),
        ([], 5),
    ]:
        write_landing(
            explode_json_records(make_dataframe(spark, "api_pages", pages)),
            str(tmp_path),
        )
        assert len(read_landed_lines(tmp_path)) == expected_count
    assert sorted(path.name for path in tmp_path.glob("ingest_date=2024-05-01/*")) == [
        "run_id=1",
        "run_id=2",
    ]


def test_landing_ignores_uncommitted_files_from_killed_job(spark, tmp_path):
    uncommitted_dir = (
        tmp_path
        / "_temporary/0/task_202405010000_0000_m_000000/ingest_date=2024-05-01/run_id=1"
    )
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-00000-killed.txt").write_text(
        '{"page_id":1,"position":0,"record":{}}\n'
    )
    write_landing(
        explode_json_records(make_dataframe(spark, "api_pages", [page(1, 1, "[{}]")])),
        str(tmp_path),
    )
    assert len(read_landed_lines(tmp_path)) == 1


def test_read_page_files_parses_date_and_page_number_from_filename(spark, tmp_path):
    (tmp_path / "requests_2024_05_15.json").write_text("[\n  {}\n]")
    (tmp_path / "2024-05-16-12.json").write_text("[]")
    (tmp_path / "notes.txt").write_text("not a page")
    assert_same_rows(
        read_page_files(spark, str(tmp_path)).withColumn(
            "page_id", F.shiftright("page_id", 32)
        ),
        [
            (0, 20240515000000, at("2024-05-15"), "[\n  {}\n]"),
            (12, 20240516000000, at("2024-05-16"), "[]"),
        ],
    )
    (tmp_path / "latest.json").write_text("[]")
    with pytest.raises(Exception, match="latest.json"):
        read_page_files(spark, str(tmp_path)).collect()


def test_cursor_defaults_to_one_day_ago_and_is_stable_on_rerun(spark, tmp_path):
    store = CursorStore(spark, str(tmp_path))
    now = at("2024-05-02 11:00:00.7")
    assert store.resolve(5, now) == at("2024-05-01 11:00")
    store.save(4, "2024-04-30T09:00:00+00:00")
    store.save(5, "2024-05-02T10:00:00+00:00")
    assert (store.resolve(5, now), store.resolve(6, now)) == (
        at("2024-04-30 09:00"),
        at("2024-05-02 10:00"),
    )


@pytest.mark.parametrize("max_pages", [1, 3, 100])
def test_capped_pull_returns_oldest_records_without_splitting_a_second(
    spark, no_broadcast, max_pages
):
    rng = random.Random(2)
    cursor = at("2024-04-22 10:00")
    offsets = [-1, 0, 0.5, 1, 1.25, 2, 2, 2, 2, 2.75, 3, 200_000]
    created_by_id = {
        record_id: cursor + timedelta(seconds=rng.choice(offsets))
        for record_id in rng.sample(range(10**6), 200)
    }
    source = [
        make_raw_record(record_id, 1, None, created_at.isoformat())
        for record_id, created_at in created_by_id.items()
    ] + [make_raw_record(-1, 1, "1", "junk")]

    pending, expected_ids = (
        sorted(
            (created_at, record_id)
            for record_id, created_at in created_by_id.items()
            if created_at > cursor
        ),
        [],
    )
    for _, same_second_records in groupby(
        pending, key=lambda item: item[0].replace(microsecond=0)
    ):
        if len(expected_ids) < 20 * max_pages:
            expected_ids += [record_id for _, record_id in same_second_records]

    pulled_df = pull_pages(
        make_dataframe(spark, "raw_requests", source),
        cursor,
        page_size=20,
        max_pages=max_pages,
    )
    assert set(FIELDS) <= set(pulled_df.columns)
    assert_same_rows(
        pulled_df.select("record_id", "position", "page_number"),
        [
            (record_id, index + 1, index // 20 + 1)
            for index, record_id in enumerate(expected_ids)
        ],
    )


def test_pull_includes_newer_timestamps_that_sort_before_cursor_as_strings(spark):
    newer = ["2024-04-21T00:02-23:59", "\t2024-04-23", "\u30002024-04-23"]
    older = ["2024-04-20T23:59-23:59", " 2024-01-01", "2024-04-22T10:00+10:00"]
    source = make_dataframe(
        spark,
        "raw_requests",
        [make_raw_record(0, 1, None, text) for text in newer + older],
    )
    assert_same_rows(
        pull_after(source, at("2024-04-22")).select("created_date"),
        [(text,) for text in newer],
    )


def test_lookback_rows_do_not_count_toward_row_limit(spark):
    source = make_dataframe(
        spark,
        "raw_requests",
        [
            make_raw_record(hour, 1, None, f"2024-04-22T0{hour}:00")
            for hour in range(10)
        ],
    )
    pulled_df = pull_after(
        source, at("2024-04-22 05:00"), row_limit=2, lookback=timedelta(hours=3)
    )
    assert sorted(
        record_id for (record_id,) in collect_rows(pulled_df.select("record_id"))
    ) == [3, 4, 5, 6, 7]


def test_csv_export_replaces_previous_export_and_round_trips(spark, tmp_path):
    rng = random.Random(3)
    special_tokens = [*'",\n\r\\ \t#\x00\ufeff\u2028é\U0001f6a7', "\r\n", "null", "\\N"]
    random_strings = [
        "".join(rng.choices(special_tokens, k=rng.randrange(2, 6))) for _ in range(500)
    ]
    texts = [None, "", *special_tokens, *random_strings, "x" * 50_000]
    numbers = [None, -0.0, 1e-320, 0.1 + 0.2, float("nan"), float("inf"), -float("inf")]
    requests = [
        request(key, agency=text, incident_zip=text, latitude=numbers[key % 7])
        for key, text in enumerate(texts)
    ]

    output = VersionedOutput(spark, str(tmp_path))
    export_csv(make_dataframe(spark, "service_requests", [request(-1)]), output)
    export_csv(make_dataframe(spark, "service_requests", requests), output)
    columns = ["unique_key", "agency", "incident_zip", "latitude"]
    assert_same_rows(
        read_export(output).select(*columns),
        [tuple(row[name] for name in columns) for row in requests],
    )
    for path in Path(output.current().path).glob("*.csv"):
        assert path.read_text().startswith(",".join([*FIELDS, "loaded_at\n"]))


def test_endpoint_posts_single_page_query(monkeypatch):
    sent_requests = []

    def fake_urlopen(http_request, timeout):
        sent_requests.append(http_request)
        return io.BytesIO(b'{"results": []}')

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    endpoint = Endpoint("https://source.invalid/query.json", token="made-up-token")

    assert (
        endpoint(PageRequest(datetime(2026, 5, 4), number=3, size=100))
        == '{"results": []}'
    )
    (http_request,) = sent_requests
    query = json.loads(http_request.data)["query"]
    assert (http_request.method, http_request.get_header("X-app-token")) == (
        "POST",
        "made-up-token",
    )
    assert "created_date > '2026-05-04T00:00:00'" in query and query.endswith(
        "LIMIT 100 OFFSET 200"
    )
    assert "made-up-token" not in repr(endpoint)
    bounded_query = PageRequest(
        datetime(2026, 5, 4), 1, 100, until=at("2026-05-05 00:00:00.999")
    ).query()
    assert "AND created_date <= '2026-05-05T00:00:00.999' ORDER BY" in bounded_query


@pytest.mark.parametrize(
    ("available", "pages"), [(0, 1), (3, 1), (4, 2), (13, 4), (20, 6), (59, 6)]
)
def test_pagination_stops_at_partial_page_or_end_of_second_containing_row_limit(
    spark, available, pages
):
    fake_api = make_fake_api(
        [
            {"unique_key": n, "created_date": f"2024-04-30T10:00:{n:02}"}
            for n in range(available)
        ]
    )
    result = fetch_pages(
        spark, fake_api, 1, at("2024-05-01"), at("2024-04-30"), page_size=4
    )
    assert (result.pages.count(), result.complete) == (pages, True)
    keys = explode_records(result.pages).select("unique_key")
    assert sorted(int(key) for (key,) in collect_rows(keys)) == list(
        range(min(available, 20))
    )


def test_pagination_stops_at_corrupt_page(spark):
    def fake_api(page_request):
        return "[{" if page_request.number == 2 else "[{}]"

    result = fetch_pages(
        spark, fake_api, 1, at("2024-05-01"), at("2024-04-30"), page_size=1
    )
    assert (sorted(collect_rows(result.pages.select("page_id"))), result.complete) == (
        [(1,), (2,)],
        False,
    )
