import base64
import gzip
import hashlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from tests.llm.corpus import generate_text, records
from tests.support import frame, get_query_plan, rows
from watchtally.llm import web_archives
from watchtally.llm.web_archives import (
    pages_to_captures,
    read_records,
    resolve_revisits,
    restore_captures,
    write_deduplicated,
)

# Synthetic test data, including a payload that mimics a WARC record and a URL that attempts header injection.
PAGES = [
    (1, "http://a.example/", "<p>é</p>"),
    (9, "http://b.example/", "<p>é</p>"),
    (None, "http://c.example/", "<p>é</p>"),
    (2, None, None),
    (3, "", ""),
    (
        4,
        "http://d.example/x y\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
    ),
    (5, "http://e.example/日本", generate_text(1, 300_000)),
]


def captures_frame(spark, pages):
    return pages_to_captures(
        frame(spark, pages, "page_id BIGINT, url STRING, html STRING"),
        "2026-01-02T03:04:05Z",
    )


def sha1_base32(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_record_types(spark, folder):
    resolved_df = resolve_revisits(read_records(spark, folder, with_payloads=False))
    return {
        page_id: rest
        for page_id, *rest in rows(
            resolved_df.select("page_id", "record_type", "refers_to")
        )
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("archives") / "with space")
    colliding_df = captures_frame(spark, PAGES + PAGES[:2]).withColumns(
        {"digest": lit(1), "original": lit(2)}
    )
    assert write_deduplicated(colliding_df, folder, archive_bytes=1_500) == len(PAGES)
    return folder


def test_highest_page_id_stores_payload_and_all_payloads_round_trip(spark, archive):
    responses = dict.fromkeys([9, 3, 4, 5], ["response", None])
    assert read_record_types(spark, archive) == responses | {
        1: ["revisit", 9],
        None: ["revisit", 9],
        2: ["revisit", 3],
    }
    resolved = {
        record["page_id"]: record
        for record in records(resolve_revisits(read_records(spark, archive)))
    }
    for page_id, _, html in PAGES:
        payload, record = (html or "").encode(), resolved[page_id]
        assert (record["payload"], record["payload_bytes"]) == (payload, len(payload))
        assert record["payload_digest"] == sha1_base32(payload)
    assert resolved[1]["refers_to_record"] == resolved[9]["record_id"]
    expected_urls = [
        "about:invalid",
        "http://d.example/x%20y%0D%0AWARC-Type:%20revisit",
        "http://e.example/日本",
    ]
    assert [resolved[page_id]["url"] for page_id in (2, 4, 5)] == expected_urls


def test_payloads_without_revisits_are_not_shuffled(spark, archive, monkeypatch):
    filtered_df = resolve_revisits(read_records(spark, archive))
    monkeypatch.setattr(web_archives, "BROADCAST_ROWS", 1)
    unfiltered_df = resolve_revisits(read_records(spark, archive))
    assert "LeftSemi" in get_query_plan(filtered_df).rpartition("partial_first")[
        2
    ] and "LeftSemi" not in get_query_plan(unfiltered_df)
    assert rows(filtered_df) == rows(unfiltered_df)


def test_output_files_are_warc_with_deduplicated_payloads(archive):
    file_contents = [
        gzip.decompress(file.read_bytes()) for file in Path(archive).glob("*.warc.gz")
    ]
    assert len(file_contents) > 1 and all(
        content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for content in file_contents
    )
    warc_text = b"".join(file_contents).decode()
    assert (
        warc_text.count("<p>é</p>") == 1
        and warc_text.count("revisit/identical-payload-digest\r\n") == 3
    )
    assert warc_text.count("WARC-Refers-To-Target-URI: http://b.example/\r\n") == 2


def test_deduplication_skips_small_payloads_and_keeps_one_response_on_ties(
    spark, folder, without_broadcasts
):
    pages = [(1, "a", "tiny"), (2, "b", "tiny"), (3, "c", "larger"), (3, "d", "larger")]
    pages += [(page_id, "hot", "the same error page") for page_id in range(10, 500)]
    write_deduplicated(
        captures_frame(spark, pages).repartition(4), folder, min_payload_bytes=5
    )
    actual = Counter(
        rows(
            resolve_revisits(read_records(spark, folder)).select(
                "payload_bytes", "refers_to"
            )
        )
    )
    assert actual == {
        (4, None): 2,
        (6, None): 1,
        (6, 3): 1,
        (19, None): 1,
        (19, 499): 489,
    }


def test_merges_third_party_archives_with_regenerated_headers(
    spark, archive, tmp_path, folder
):
    # Synthetic crawler output with a revisit whose original response is in the other archive.
    (tmp_path / "crawl.warc").write_bytes(
        b"WARC/1.0\r\nwarc-type: request\r\ncontent-length: 3\r\n\r\nGET\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Page-ID: 20\r\nWARC-Target-URI: http://f.example/\r\n"
        + f"WARC-Payload-Digest: sha1:{sha1_base32('<p>é</p>'.encode())}\r\nContent-Length: 0\r\n\r\n\r\n\r\n".encode()
    )
    crawl_path = str(tmp_path / "crawl.warc")
    with pytest.raises(PySparkException, match="No payload"):
        restore_captures(read_records(spark, crawl_path)).collect()
    write_deduplicated(
        restore_captures(read_records(spark, archive, crawl_path)), folder
    )
    merged = read_record_types(spark, folder)
    assert (
        merged[20] == ["response", None]
        and merged[9] == merged[1] == ["revisit", 20]
        and len(merged) == 8
    )


def test_merge_preserves_http_status_and_content_encoding(spark, tmp_path, folder):
    # Synthetic crawler output. One revisit has no HTTP headers; the other's headers lack the terminating blank line.
    gzip_payload = gzip.compress(b"<p>gone</p>", mtime=0)
    headers_404 = b"HTTP/1.1 404 Not Found\r\nContent-Type: text/html\r\nContent-Encoding: gzip\r\n\r\n"
    headers_410 = headers_404.replace(b"404 Not Found", b"410 Gone")
    headers_301 = b"HTTP/1.1 301 Moved\r\nLocation: http://b.example/caf\xe9\r\n\r\n"
    blocks = [
        ("response", headers_404 + gzip_payload),
        ("revisit", b""),
        ("revisit", headers_410[:-2]),
        ("response", headers_301),
    ]
    with open(tmp_path / "crawl.warc", "wb") as crawl_file:
        for page_id, (record_type, block) in enumerate(blocks):
            fields = f"WARC-Type: {record_type}\r\nWARC-Page-ID: {page_id}\r\nContent-Type: application/http\r\n"
            fields += (
                f"WARC-Payload-Digest: sha1:{sha1_base32(gzip_payload)}\r\n"
                if record_type == "revisit"
                else ""
            )
            crawl_file.write(
                f"WARC/1.0\r\n{fields}Content-Length: {len(block)}\r\n\r\n".encode()
                + block
                + b"\r\n\r\n"
            )
    write_deduplicated(restore_captures(read_records(spark, crawl_file.name)), folder)
    assert rows(
        read_records(spark, folder).select(
            "page_id", "record_type", "http_head", "payload"
        )
    ) == [
        (0, "revisit", headers_404, None),
        (1, "revisit", headers_404, None),
        (2, "response", headers_410, gzip_payload),
        (3, "response", headers_301, b""),
    ]


def test_resolves_revisit_with_hex_sha1_digest(spark, archive, tmp_path):
    # Synthetic crawler output with three revisits: a SHA-1 digest, a SHA-256 digest and an empty digest.
    payload = "<p>é</p>".encode()
    digests = [
        f"{algorithm}:{hashlib.new(algorithm, payload).hexdigest()}"
        for algorithm in ("sha1", "sha256")
    ] + [""]
    record_template = "WARC/1.0\nWARC-Type: revisit\nWARC-Page-ID: {}\nWARC-Payload-Digest: {}\nContent-Length: 0\n\n\n\n"
    crawl_path = tmp_path / "crawl.warc"
    crawl_path.write_text(
        "".join(record_template.format(*fields) for fields in enumerate(digests, 20)),
        newline="\r\n",
    )
    resolved_df = resolve_revisits(
        read_records(spark, archive, str(crawl_path))
    ).filter("page_id >= 20")
    expected = [(20, 9, payload), (21, None, None), (22, None, None)]
    assert rows(resolved_df.select("page_id", "refers_to", "payload")) == expected


def test_corrupt_record_raises_error(spark, archive, tmp_path):
    # Deliberately corrupt a payload for the test.
    original_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(archive).glob("*.warc.gz")
    )
    (tmp_path / "damaged.warc").write_bytes(original_bytes.replace(b"<p>", b"<q>"))
    with pytest.raises(PySparkException, match="is damaged"):
        read_records(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_records_and_existing_output_is_rejected(spark, folder):
    assert (
        write_deduplicated(captures_frame(spark, []), folder) == 0
        and read_record_types(spark, folder) == {}
    )
    with pytest.raises(FileExistsError):
        write_deduplicated(captures_frame(spark, PAGES), folder)
