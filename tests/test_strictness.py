"""Which payloads are posts, and which accounts a timeline export takes."""

from __future__ import annotations

import json

from postlytics.operators.parse import parse_posts, quarantine
from postlytics.plans.archive import timeline_export
from tests.helpers import T0, messages, post


def test_only_strict_json_with_a_string_text_is_a_post(spark):
    made = {  # made-up payloads and why they are rejected; None for posts
        post("1"): None, " " + post("2", created_at="Sun Mar 01 00:00:00 -0500 2026") + "\n": None,
        post("3").replace('"', "'"): "bad_json", post("4") + " x": "bad_json", post("5") + post("6"): "bad_json", f"{post('5')},{post('6')}": "bad_json",
        "[1]": "bad_json", '"text"': "bad_json", post("7", text=5): "missing_text", post("7", text={"a": 1}): "missing_text", post("7", text=None): "missing_text",
        '{"limit": null}': "notice", '{"delete": {"status": {"id_str": "9"}}, "id_str": ""}': "notice", '{"text": "a"}': "missing_id",
        post("8", user=""): "missing_user", " \t": "empty"}
    table = messages(spark, [*made, None])
    assert {r["payload"]: r["reason"] for r in quarantine(table).collect()} == {k: v for k, v in made.items() if v} | {None: "empty"}
    found = {r["id"]: r["created_at"] for r in parse_posts(table, ["id", "created_at"]).collect()}
    assert found == {"1": T0, "2": None}


def test_timeline_export_takes_both_tables_and_the_author_of_each_post(spark, tmp_path):
    # made up: user7 was asked for under an older name, and others under that of user7
    rows = [(1, "old_name", 1, 0, T0, post("1", 'a "b",\nc')), (1, "old_name", 1, 1, T0, post("2", "RT a")), (1, "user7", 1, 2, T0, post("3", "no", "8"))]
    spark.createDataFrame(rows, "fetch_id bigint, requested_name string, page int, item_no int, fetched_at timestamp, payload string").write.parquet(f"{tmp_path}/account_timelines.parquet")
    later = [(2, 99, 1, 0, T0, post("1", "later")), (2, 99, 1, 1, T0, post("2", "not a retweet")), (2, 99, 1, 2, T0, json.dumps({"id_str": "4"}))]
    spark.createDataFrame(later, "fetch_id bigint, requested_uid bigint, page int, item_no int, fetched_at timestamp, payload string").write.parquet(f"{tmp_path}/timeline_posts.parquet")
    spark.createDataFrame([(1, "account", " @USER7 ", T0)], "term_id bigint, kind string, term string, added_at timestamp").write.parquet(f"{tmp_path}/watch_terms.parquet")
    assert sorted(map(tuple, timeline_export(spark, str(tmp_path)).collect())) == [("1", 'a "b",\nc'), ("2", "not a retweet")]
