"""Tests for ingesting uploads, archives, JSON feeds and web pages. All malformed inputs are synthetic."""

import gzip
import hashlib
import json
import random
from collections import defaultdict
from datetime import timedelta

from footfall.plans.analyze import analyze_uploads
from footfall.plans.ingest import (
    BronzeObjectStore,
    ingest,
    land_uploads_raw,
    ingest_json_feed,
)
from footfall.plans.warehouse import FILE_FIELDS, FILE_KEY_FIELDS, IntakeZones
from footfall.queries import analysis, ingestion, inputs
from footfall.session import override_setting
from footfall.sources import archives
from footfall.sources.datasets import SCHEMAS, read_table
from footfall.sources.feed import parse_feed
from footfall.sources.uploads import content_metadata_columns, validate_uploads
from footfall.sources.web import extract_page_texts
from tests import brute_force
from tests.awkward_tables import ARCHIVE_MEMBERS, FEED, NOON, PAGES
from tests.support import (
    make_tar_gz,
    assert_same_rows,
    list_data_files,
    encode_upload_body,
    collect_sorted_rows,
    make_tar,
)


def content_sha256(file):
    return hashlib.sha256(file["content"]).hexdigest()


def test_bronze_holds_every_plain_and_extracted_file(spark, data_dir):
    expected = [
        (
            file["upload_id"],
            file["member_no"],
            file["batch_id"],
            file["file_name"],
            len(file["content"]),
            content_sha256(file),
        )
        for file in brute_force.expected_bronze_files(data_dir)
    ]
    assert_same_rows(
        collect_sorted_rows(ingestion.ingest_uploads(spark, data_dir)), expected
    )


def test_chunking_preserves_file_metadata(spark, awkward_dir):
    with override_setting(spark, archives.MAX_ROW_BYTES_SETTING, 4):
        test_bronze_holds_every_plain_and_extracted_file(spark, awkward_dir)


def test_archive_listing(spark, data_dir):
    expected = []
    for upload in brute_force.uploads(data_dir):
        if upload["content"] is None or upload["content_type"] != "application/x-gzip":
            continue
        files = brute_force.extract_archive_files(upload["content"])
        if files is None:
            expected.append((upload["upload_id"], 0, None, None, None, "bad_archive"))
        for member_no, (path, content) in enumerate(files or [], start=1):
            name = path.split("/")[-1]
            status = "sidecar" if name.startswith("._") else "ok"
            expected.append(
                (upload["upload_id"], member_no, path, name, len(content), status)
            )
    assert_same_rows(
        collect_sorted_rows(ingestion.ingest_archives(spark, data_dir)), expected
    )


def test_tar_corrupted_after_first_member_yields_no_files(spark):
    tar = make_tar(ARCHIVE_MEMBERS[1:])
    corrupt_tars = [tar[:1024], tar[:1100], tar[:1024] + b"x" * 512 + tar[1536:]]
    uploads_df = spark.createDataFrame(
        [(i, gzip.compress(x)) for i, x in enumerate(corrupt_tars)],
        "id INT, content BINARY",
    )
    assert collect_sorted_rows(
        archives.expand_archives(uploads_df), "id", "member_no"
    ) == [(0, 0), (1, 0), (2, 0)]


def test_archive_larger_than_one_batch_is_fully_extracted(spark):
    content = make_tar_gz(
        [(f"{i}.txt", bytes([i]) * (archives.BATCH_BYTES // 2)) for i in range(5)]
    )
    members_df = archives.expand_archives(
        spark.createDataFrame([(1, content)], "id INT, content BINARY")
    )
    actual = collect_sorted_rows(
        members_df.selectExpr(
            "member_no", "length(content)", "hex(substring(content, -1))"
        )
    )
    assert actual == [(i + 1, archives.BATCH_BYTES // 2, f"0{i}") for i in range(5)]


def test_batch_ids_are_utc_in_any_session_time_zone(spark, awkward_dir):
    with override_setting(spark, "spark.sql.session.timeZone", "Pacific/Auckland"):
        batch_ids = collect_sorted_rows(
            validate_uploads(read_table(spark, awkward_dir, "uploads"))
            .select("batch_id")
            .distinct()
        )
    assert batch_ids == [("20240315120000",), ("20241231235959",)]


def test_invalid_uploads_are_quarantined_and_only_accepted_uploads_land(
    spark, awkward_dir, tmp_path
):
    intake = IntakeZones.under(spark, str(tmp_path))
    ingest(read_table(spark, awkward_dir, "uploads"), intake)
    reason_counts = collect_sorted_rows(
        intake.quarantine.read().groupBy("reason").count()
    )
    assert reason_counts == [
        ("bad_archive", 5),
        ("bad_body", 7),
        ("bad_type", 3),
        ("no_name", 2),
    ]
    accepted = [
        (x["upload_id"], x["content"])
        for x in brute_force.uploads(awkward_dir)
        if x["content"] is not None
    ]
    assert (
        collect_sorted_rows(intake.landing.read(), "upload_id", "content") == accepted
    )


def test_ingest_resumes_interrupted_run_and_is_idempotent(spark, awkward_dir, tmp_path):
    intake = IntakeZones.under(spark, str(tmp_path))
    uploads_df = read_table(spark, awkward_dir, "uploads")
    warehouse = inputs.create_warehouse(spark, awkward_dir, FILE_KEY_FIELDS)
    predictor = inputs.load_external_predictor(spark, awkward_dir)
    land_uploads_raw(uploads_df, intake)
    analyze_uploads(uploads_df, intake, warehouse, predictor)
    assert intake.landing.read().count() == 12
    assert intake.bronze.read().count() == len(
        brute_force.expected_bronze_files(awkward_dir)
    )

    def snapshot_state():
        return (
            list_data_files(tmp_path),
            collect_sorted_rows(warehouse.read()),
            warehouse.dictionary.read().count(),
        )

    state_before = snapshot_state()
    analyze_uploads(uploads_df, intake, warehouse, predictor)
    assert snapshot_state() == state_before


def test_uploads_to_gold_matches_reference(spark, data_dir):
    scanner = brute_force.StressScanner(data_dir)
    expected = []
    for file in brute_force.expected_bronze_files(data_dir):
        text = file["content"].decode(errors="replace")
        if brute_force.tokens(text):
            metadata = (
                file["upload_id"],
                file["member_no"],
                file["batch_id"],
                file["file_name"].split(".")[0],
            )
            expected.append(
                (*metadata, *brute_force.compute_rates(scanner.stress(text)))
            )
    assert_same_rows(
        collect_sorted_rows(analysis.uploads_to_gold(spark, data_dir)), expected
    )


def test_upsert_by_name_keeps_latest_write(spark, data_dir):
    writes_by_key, expected = defaultdict(list), []
    for file in brute_force.expected_bronze_files(data_dir):
        writes_by_key[file["batch_id"], file["file_name"]].append(file)
    for upsert_key, files in writes_by_key.items():
        latest = max(
            files,
            key=lambda file: (
                file["received_at"],
                file["upload_id"],
                file["member_no"],
            ),
        )
        counts = len(files), len(set(map(content_sha256, files)))
        expected.append(
            (
                *upsert_key,
                latest["upload_id"],
                latest["member_no"],
                content_sha256(latest),
                *counts,
            )
        )
    assert_same_rows(
        collect_sorted_rows(ingestion.bronze_upsert_by_name(spark, data_dir)), expected
    )


def test_late_arriving_write_does_not_overwrite_newer_record(spark, tmp_path):
    bronze = BronzeObjectStore.under(spark, str(tmp_path))

    def upsert_file(upload_id, microseconds, content):
        row = (
            upload_id,
            0,
            "20240315120000",
            NOON - timedelta(microseconds=microseconds),
            "a.txt",
            content,
        )
        file = spark.createDataFrame([row], f"{FILE_FIELDS}, content BINARY")
        bronze.upsert(file.select("*", *content_metadata_columns()))

    upsert_file(1, 5, b"first")
    upsert_file(2, 0, b"last")
    upsert_file(3, 9, b"first")
    assert collect_sorted_rows(
        bronze.report(), "upload_id", "n_writes", "n_contents"
    ) == [(2, 3, 2)]
    files_before = list_data_files(tmp_path)
    upsert_file(2, 0, b"last")
    assert list_data_files(tmp_path) == files_before


def test_feed_validation_matches_reference(spark, data_dir):
    feed = brute_force.table(data_dir, "json_feed")
    expected = [
        (row["record_id"], *brute_force.parse_feed_record(row["line"])) for row in feed
    ]
    assert_same_rows(
        collect_sorted_rows(ingestion.scan_json_feed(spark, data_dir)), expected
    )


def test_parse_feed_matches_strict_parser_on_fuzzed_records(spark):
    rng = random.Random(0)
    record = json.dumps(
        {
            "meta": {"pages": [1, -2.5e3, None, True], "s": "\\n"},
            "name": "é.txt",
            "text": 'a\n"b"',
        }
    )
    lines = []
    for _ in range(3000):
        line = record
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(line) + 1)
            line = (
                line[:pos]
                + rng.choice(["", *"{}[]\",:\\' \t0e.-/"])
                + line[pos + rng.randint(0, 2) :]
            )
        lines.append(line)
    parsed_df = parse_feed(
        spark.createDataFrame(enumerate(lines), "record_id BIGINT, line STRING")
    )
    expected = [
        (i, line, *brute_force.parse_feed_record(line)) for i, line in enumerate(lines)
    ]
    assert_same_rows(
        collect_sorted_rows(parsed_df, "record_id", "line", "status", "name", "text"),
        expected,
    )


def test_invalid_feed_records_are_quarantined_unmodified(spark, awkward_dir, tmp_path):
    for _ in range(2):
        ingest_json_feed(read_table(spark, awkward_dir, "json_feed"), str(tmp_path))
    quarantined_rows = collect_sorted_rows(
        spark.read.parquet(str(tmp_path)), "record_id", "status", "line"
    )
    assert (
        quarantined_rows
        == [
            (i, brute_force.parse_feed_record(line)[0], line)
            for i, line in enumerate(FEED)
        ][2:]
    )


def test_html_text_extraction_matches_reference(spark, data_dir):
    expected = []
    for page in brute_force.table(data_dir, "online_works"):
        text = brute_force.extract_page_text(page["html"])
        expected.append(
            (page["page_id"], page["url"], text, len(text.split("\n")) if text else 0)
        )
    assert_same_rows(
        collect_sorted_rows(ingestion.scan_html(spark, data_dir)), expected
    )


def test_html_text_extraction_edge_cases(spark):
    pages_df = spark.createDataFrame(enumerate(PAGES), "page_id BIGINT, html STRING")
    assert [
        text
        for _, text in collect_sorted_rows(
            extract_page_texts(pages_df), "page_id", "text"
        )
    ] == [
        "The Cat\nsat\nupon a\nmat",
        "happy cat sat",
        "hellothe sun",
        "1 < 2 &amp; <p> 'tis ’é x &bogus;",
        "one\ntwo",
        "",
        "",
        None,
    ]


def test_html_text_extraction_handles_large_page(spark):
    page = (
        "<p "
        + 'a="b" ' * 50_000
        + ">"
        + "a line<br>" * 100_000
        + "<script>"
        + "x<y;" * 100_000
        + "</script>"
    )
    assert collect_sorted_rows(
        extract_page_texts(spark.createDataFrame([(page,)], "html STRING")), "n_lines"
    ) == [(100_000,)]


def test_web_to_gold_keeps_latest_fetch_per_url(spark, data_dir):
    pages = sorted(
        brute_force.table(data_dir, "online_works"), key=lambda page: page["page_id"]
    )
    scanner = brute_force.StressScanner(data_dir)
    expected = []
    for url, page in {page["url"]: page for page in pages}.items():
        text = brute_force.extract_page_text(page["html"]) or ""
        if brute_force.tokens(text):
            expected.append(
                (
                    url,
                    page["page_id"],
                    scanner.stress(text),
                    *brute_force.compute_rates(scanner.stress(text)),
                )
            )
    assert_same_rows(
        collect_sorted_rows(analysis.web_to_gold(spark, data_dir)), expected
    )


def test_file_over_row_size_limit_is_listed_and_stored_in_chunks(spark, tmp_path):
    large_content = random.Random(0).randbytes(2500)
    intake = IntakeZones.under(spark, str(tmp_path))
    body = encode_upload_body(
        make_tar_gz([("book.txt", large_content), ("poem.txt", b"cat")])
    )
    uploads_df = spark.createDataFrame(
        [(1, "a.tgz", "application/x-gzip", body, NOON)], SCHEMAS["uploads"]
    )
    with override_setting(spark, archives.MAX_ROW_BYTES_SETTING, 1000):
        for _ in range(2):
            ingest(uploads_df, intake)
    assert collect_sorted_rows(
        intake.bronze.read(), "member_no", "n_bytes", "sha256", "content"
    ) == [
        (1, 2500, hashlib.sha256(large_content).hexdigest(), None),
        (2, 3, hashlib.sha256(b"cat").hexdigest(), b"cat"),
    ]
    assert (
        b"".join(
            chunk
            for _, chunk in collect_sorted_rows(
                intake.chunks.read(), "chunk_no", "content"
            )
        )
        == large_content
    )
    assert intake.quarantine.read().isEmpty()


def test_feed_validation_is_unaffected_by_json_parser_limits(spark):
    deep = "[" * 50_000 + "]" * 50_000
    extra_fields = [
        '"n":' + "7" * 5_000,
        f'"deep":{deep}',
        f'"{"k" * 60_000}":1',
        f'"deep":[{deep},]',
    ]
    lines = [f'{{"name":"a",{extra},"text":"b\\n"}}' for extra in extra_fields] + [
        '{"name":{"a":1,"a":2},"text":"b"}'
    ]
    parsed_df = parse_feed(
        spark.createDataFrame(enumerate(lines), "record_id BIGINT, line STRING")
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(parsed_df, "record_id", "status", "name", "text")
    ] == [
        *[("ok", "a", "b\n")] * 3,
        ("bad_json", None, None),
        ("bad_fields", None, None),
    ]


def test_html_text_extraction_handles_unbalanced_tags_and_overlong_numeric_entities(
    spark,
):
    expected_by_html = {
        "<p>&#" + "0" * 5000 + "65; &#" + "9" * 5000 + ";": "A \ufffd",
        "<head><title>t</title><p>poem line</p>": "poem line",
        "<head><meta><title>t</title> bare words": "bare words",
        "<nav>a</footer>menu</nav>poem": "poem",
        "<div><nav>menu</div><p>poem</p>": "poem",
        "<nav><nav>a</nav>b</nav>poem": "poem",
        "<p>poem" + " <a" * 200_000: "poem" + " <a" * 200_000,
    }
    pages_df = spark.createDataFrame(
        enumerate(expected_by_html), "page_id BIGINT, html STRING"
    )
    assert collect_sorted_rows(extract_page_texts(pages_df), "page_id", "text") == list(
        enumerate(expected_by_html.values())
    )
