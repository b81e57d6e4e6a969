"""Delivered-file jobs against a plain Python reading of the same bodies."""

import json
import re
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from lakeforge.plans import game_log_jobs as jobs
from support import data_folder

SPACED = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$")
ZULU = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$")


class Repeated(Exception):
    pass


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Repeated()
    return dict(pairs)


def parse(body):
    try:
        doc = json.loads(body, object_pairs_hook=_no_repeats)
    except (ValueError, Repeated):
        return None
    return doc if isinstance(doc, list) else None


def event_time(v):
    if not isinstance(v, str):
        return None
    try:
        if SPACED.match(v):
            return datetime.strptime(v, "%Y-%m-%d %H:%M:%S.%f")
        if ZULU.match(v):
            return datetime.strptime(v, "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None
    return None


def text(v):
    return v if isinstance(v, str) else (None if v is None else json.dumps(v))


def deliveries(folder):
    return pq.read_table(f"{folder}/log_deliveries.parquet").to_pylist()


FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", FOLDERS)
def test_parse_game_logs(spark, scale):
    folder = data_folder(scale)
    want = Counter()
    for d in deliveries(folder):
        for e in parse(d["body"]) or []:
            if isinstance(e, dict) and e.get("ip_address") is not None:
                want[(text(e.get("ip_address")), e.get("user_event"), e.get("user_login"),
                      event_time(e.get("datetime_iso8601")))] += 1
    got = Counter(tuple(r) for r in jobs.parse_game_logs(spark, folder).collect())
    assert got == want


@pytest.mark.parametrize("scale", FOLDERS)
def test_feed_version_counts(spark, scale):
    folder = data_folder(scale)
    want = Counter()
    for d in deliveries(folder):
        arr = parse(d["body"])
        if arr is None:
            want["unparsed"] += 1
            continue
        for e in arr:
            if isinstance(e, dict) and e.get("ip_address") is not None:
                want["new"] += 1
            elif isinstance(e, dict) and e.get("agent") is not None:
                want["old"] += 1
            else:
                want["other"] += 1
    got = {r.feed: r.records for r in jobs.feed_version_counts(spark, folder).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("scale", FOLDERS)
def test_strict_validation(spark, scale):
    folder = data_folder(scale)
    want = {}
    for d in deliveries(folder):
        arr = parse(d["body"])
        reason = None
        if arr is None:
            reason = "unparsable"
        elif not arr:
            reason = "empty"
        elif any(not isinstance(e, dict) for e in arr):
            reason = "not_object"
        elif any(event_time(e.get("datetime_iso8601")) is None for e in arr):
            reason = "bad_time"
        elif any(len(e.get("user_login") or "") > 100 or len(e.get("user_event") or "") > 25
                 for e in arr if isinstance(e.get("user_login") or "", str) and isinstance(e.get("user_event") or "", str)):
            reason = "too_long"
        if reason:
            want[d["file_name"]] = reason
    got = {r.file_name: r.reason for r in jobs.strict_log_validation(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", FOLDERS)
def test_batch_load_and_tallies(spark, scale):
    folder = data_folder(scale)
    want = Counter()
    raw = parsed = 0
    for d in deliveries(folder):
        for i, e in enumerate(parse(d["body"]) or []):
            if isinstance(e, dict):
                raw += 1
                parsed += isinstance(e.get("ip_address"), str)
                want[(d["file_name"], i + 1, event_time(e.get("datetime_iso8601")), text(e.get("user_event")),
                      text(e.get("user_login")), text(e.get("ip_address")))] += 1
    loaded = jobs.load_log_files(spark, folder).drop("load_ltz")
    assert Counter(tuple(r) for r in loaded.collect()) == want
    tallies = {r.stage: r.row_count for r in jobs.log_stage_tallies(spark, folder).collect()}
    assert tallies["files"] == len(deliveries(folder))
    assert tallies["raw"] == raw and tallies["parsed"] == parsed
