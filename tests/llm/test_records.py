"""WARC archives and chat messages."""

import base64
import hashlib
import json

from roofline.llm.chats import formatted
from roofline.llm.warc import archive_pages, read_archive, resolve_revisits


def test_archives_come_back_with_each_payload_once(spark, tmp_path):
    odd = "WARC/1.1\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    html = {1: "same", 2: "other", 3: "same", 4: None, 5: "", 6: odd, 7: "é日\n", 8: "same"}
    rows = [(k, None if k == 2 else f"http://x/{k}\r\nWARC-Type: no", h, "extra") for k, h in html.items()]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string")
    for least, revisits in ((0, {1: 8, 3: 8, 4: 5}), (3, {1: 8, 3: 8}), (9, {})):
        first, second = str(tmp_path / f"a{least}"), str(tmp_path / f"b{least}")
        archive_pages(pages, first, "2024-01-01T00:00:00Z")
        assert {r.page_id: bytes(r.payload).decode() for r in read_archive(spark, first).collect()} == {k: h or "" for k, h in html.items()}
        resolve_revisits(spark, first, second, least)
        found = {r.page_id: r for r in read_archive(spark, second).collect()}
        assert {k: r.refers_to for k, r in found.items() if r.record_type == "revisit"} == revisits
        for k, r in found.items():
            whole = (html[k] or "").encode()
            assert r.payload_bytes == len(whole) and bytes(r.payload) == (b"" if k in revisits else whole)
            assert r.payload_digest == base64.b32encode(hashlib.sha1(whole).digest()).decode()
    archive_pages(pages.limit(0), str(tmp_path / "none"), "2024-01-01T00:00:00Z")
    assert read_archive(spark, str(tmp_path / "none")).count() == 0


def test_page_with_two_payloads_keeps_the_one_found_nowhere_else(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "same"), (1, "u", "only here"), (2, "u", "same")], "page_id long, url string, html string")
    first, second = str(tmp_path / "a"), str(tmp_path / "b")
    archive_pages(pages, first, "2024-01-01T00:00:00Z")
    resolve_revisits(spark, first, second)
    found = sorted((r.page_id, r.record_type, bytes(r.payload).decode()) for r in read_archive(spark, second).collect())
    assert found == [(1, "response", "only here"), (1, "revisit", ""), (2, "response", "same")]


def test_calls_and_results_are_linked_ordered_and_checked(spark):
    # invented chat turns
    rows = [
        (1, 0, "user", "weather?", None, None, None),
        (1, 1, "tool", "early", "b", None, None),
        (1, 2, "assistant", "", "a", "find", '{"n": 2, "q": "x"}'),
        (1, 3, "assistant", "", "b", "find", '{"q": 5, "z": 1}'),
        (1, 4, "tool", "late", "a", None, None),
        (2, 0, "tool", "lost", "a", None, None),
        (2, 1, "assistant", "", "c", "find", "oops"),
        (2, 2, "assistant", "", "d", "nosuch", "{}"),
        (2, 3, "assistant", "", "e", "find", '{"q": null}'),
        (None, None, None, None, None, None, None),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string")
    tools = spark.sql(
        "SELECT 'find' tool, array(named_struct('name', 'q', 'type', 'string', 'required', true),"
        " named_struct('name', 'n', 'type', 'integer', 'required', false)) parameters"
    )
    found = formatted(messages, tools).orderBy("conv_id", "place").collect()
    assert [(r.conv_id, r.turn) for r in found] == [(None, None), (1, 0), (1, 2), (1, 3), (1, 1), (1, 4), (2, 0), (2, 1), (2, 2), (2, 3)]
    by = {(r.conv_id, r.turn): r for r in found}
    assert by[1, 2].faults == [] and by[1, 3].faults == ["type q", "unknown z"]
    assert (by[2, 1].faults, by[2, 2].faults, by[2, 3].faults) == (["not an object"], ["unknown tool"], ["missing q"])
    assert (by[1, 2].linked, by[1, 1].linked, by[2, 0].linked, by[2, 1].linked, by[1, 0].linked) == (True, True, False, False, None)
    assert by[1, 2].message == '{"arguments":{"n":2,"q":"x"},"content":"","name":"find","role":"assistant","tool_call_id":"a"}'
    assert json.loads(by[2, 1].message)["arguments"] == "oops"
    assert formatted(messages.limit(0), tools.limit(0)).count() == 0
