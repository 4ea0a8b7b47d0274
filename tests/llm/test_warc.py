"""Archives: exact round trips, equal files on every run, and damage that is noticed."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest

from surveylab.llm import warc

SCHEMA = "page_id long, url string, html string, digest string, refers_to long, task int, bytes long"
LONG = "<p>é</p>\r\n\r\n" * 200


@pytest.fixture(scope="module")
def rows():
    plain = [(k, f"https://example.org/{k}", f"<html>{'x' * (k * 37 % 3000)} {k}") for k in range(300)]
    copies = [(1000 + 7 * k, "https://example.org/a b\r\nc", LONG) for k in range(60)]
    small = [(2000 + k, None, "short") for k in range(3)]
    odd = [(3000, "u", None), (3001, "u", ""), (None, "u", LONG), (None, "u", "y" * 1500), (None, "u", "y" * 1500), (1413, "u", LONG), (1413, "v", LONG), (2002, "u", "short")]
    return plain + copies + small + odd


@pytest.fixture(scope="module")
def pages(spark, rows):
    return spark.createDataFrame([(*r, "", 0, 0, 0) for r in rows], SCHEMA)


def _expected(rows):
    texts = [(k, (html or "").encode()) for k, _, html in rows]
    most, stored, out = {}, set(), []
    for k, text in texts:
        most[text] = max(most.get(text, -1), -1 if k is None else k)
    for k, text in texts:
        largest = None if most[text] < 0 else most[text]
        whole = len(text) < 1000 or (k == largest and text not in stored)
        stored |= {text} if whole else set()
        out.append((k, len(text), hashlib.sha1(text).hexdigest(), "response" if whole else "revisit", None if whole else largest))
    return sorted(out, key=repr)


def test_pages_read_back_as_written(spark, pages, rows):
    found = warc.archive_digests(pages)
    assert sorted(map(tuple, found.collect()), key=repr) == _expected(rows)
    assert warc.archive_digests(pages.limit(0)).count() == 0


def test_files_are_equal_on_every_run_and_roll_by_size(spark, pages, rows, scratch_dir):
    files = []
    for k, table in enumerate((pages, pages.repartition(13))):
        folder = f"{scratch_dir}/{k}"
        warc.write_archives(table, folder, file_bytes=20_000, task_bytes=100_000)
        files.append(sorted(map(tuple, spark.read.parquet(f"{folder}/manifest").collect())))
        assert sorted(f for f in os.listdir(folder) if f != "manifest") == [f[0] for f in files[k]]
    assert files[0] == files[1] and len(files[0]) > 5
    assert all(f[2] < 40_000 for f in files[0]) and sum(f[1] for f in files[0]) == len(rows)
    texts = {html or "" for _, _, html in rows}
    found = warc.read_archives(spark, f"{scratch_dir}/0")
    assert {bytes(r.payload).decode() for r in found.collect() if r.record_type == "response"} == texts
    # Records stand in order of their ids, and any reader of compressed files can read them.
    whole = gzip.open(f"{scratch_dir}/0/{files[0][0][0]}").read()
    ids = [int(line.split(b": ")[1]) for line in whole.split(b"\r\n") if line.startswith(b"Page-ID")]
    assert whole.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo") and ids == sorted(ids) and len(ids) == files[0][0][1]


def test_damage_raises_an_error():
    record = gzip.decompress(warc.page_record(1, "u", b"text", b"", 0, 1, False, warc.DATE))
    assert warc.parse_record(record)["payload"] == b"text"
    with pytest.raises(ValueError, match="damaged"):
        warc.parse_record(record.replace(b"text\r\n\r\n", b"tent\r\n\r\n"))


def test_ranges_hold_their_size(spark):
    keys = [*range(0, 4000), *range(1 << 60, (1 << 60) + 500), -(1 << 62)]
    starts = warc.range_starts(spark.createDataFrame([(k, 10 + k % 7) for k in keys], "key long, bytes long"), 1000)
    held = [0] * (len(starts) + 1)
    for k in keys:
        held[sum(s <= k for s in starts)] += 10 + k % 7
    assert max(held) <= 1000 and len(held) < 80
    assert warc.range_starts(spark.createDataFrame([], "key long, bytes long"), 5) == []
