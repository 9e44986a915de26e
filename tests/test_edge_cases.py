"""Untidy input, made up for these tests, with results worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from ringcorpus.functions.columns import fold_diacritics
from ringcorpus.functions.html import Element, Text, iter_nodes, parse
from ringcorpus.operators.links import robots_rules
from ringcorpus.operators.messages import parse_messages
from ringcorpus.operators.profiles import list_profiles
from ringcorpus.operators.upsert import replace_by_key
from ringcorpus.plans.index import VectorIndex
from ringcorpus.sources.tables import spread


def texts(html):
    return [n.data for n in iter_nodes(parse(html)) if isinstance(n, Text)]


def test_a_bare_less_than_sign_stays_in_its_text():
    assert texts("<p>x<3 and y < 4</p>") == ["x<3 and y < 4"]
    assert texts("<h1>Ana <3 Ruiz</h1>") == ["Ana <3 Ruiz"]


def test_every_tag_separates_texts():
    assert texts("<p>a</i>b<!-- c -->d</p>") == ["a", "b", " c ", "d"]


def test_rows_without_end_tags_are_siblings():
    rows = [n for n in iter_nodes(parse("<table><tr><td>1<td>2<tr><td>3<td>4</table>")) if isinstance(n, Element) and n.tag == "tr"]
    assert [[t.data for t in iter_nodes(r) if isinstance(t, Text)] for r in rows] == [["1", "2"], ["3", "4"]]


def test_marks_are_dropped_in_every_script(spark):
    row = spark.createDataFrame([("がé\U0001d165x",)], ["t"]).select(fold_diacritics(F.col("t"))).first()
    assert row[0] == "かex"


def test_robots_values_are_trimmed_of_tabs(spark):
    rules = robots_rules(spark.createDataFrame([("http://a.test", "User-agent:\t*\nDisallow:\t/x\t")], ["origin", "body"])).collect()
    assert [(r["agent"], r["kind"], r["path"]) for r in rules] == [("*", "disallow", "/x")]


def test_a_url_of_white_space_is_empty(spark):
    rows = parse_messages(spark.createDataFrame([(1, '{"url": "\\t"}')], "msg_id long, value string"))
    assert rows.select("stage").first()[0] == "validate"


def test_a_message_is_one_whole_json_object(spark):
    good = ['{"url": "a"}', ' {"url": "a", "status": 200}\n', '{"url": "a", "status": 20000000000000000000}']
    bad = ['{"url": "a"} junk', '{"url": "a"}]', '{"url": "a"}, {"url": "b"}', '{"url": "a"}{"url": "b"}', "[]", "null", "", None]
    invalid = ['{"url": "a", "status": 200.0}', '{"url": "a", "status": "200"}', "{}"]
    rows = spark.createDataFrame(list(enumerate(good + bad + invalid)), "msg_id long, value string")
    stages = [r["stage"] for r in parse_messages(rows).orderBy("msg_id").collect()]
    assert stages == [None] * len(good) + ["parse"] * len(bad) + ["validate"] * len(invalid)


def test_null_keys_are_replaced(spark):
    old, new = (spark.createDataFrame(rows, "k string, n int") for rows in ([(None, 1), ("a", 1), ("b", 1)], [(None, 2), ("a", 2)]))
    assert sorted(map(tuple, replace_by_key(old, new, "k").collect()), key=str) == [("a", 2), ("b", 1), (None, 2)]


def test_spreading_runs_nothing(spark):
    spark.sparkContext.setJobGroup("planning", "planning")
    counted = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    assert spread(counted).count() == 7
    ran = len(spark.sparkContext.statusTracker().getJobIdsForGroup("planning"))
    spread(counted)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("planning")) == ran
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_positions_are_complete_on_a_large_store(spark):
    n = 400_000
    profiles = spark.range(n).select(F.sha2(F.col("id").cast("string"), 256).alias("url"), F.lit("x").alias("name"))
    requests = spark.createDataFrame([(1, 0, 0)], "req_id long, page_limit int, page_skip int")
    found = list_profiles(requests, profiles).agg(F.count("*"), F.countDistinct("pos"), F.min("pos"), F.max("pos")).first()
    assert tuple(found) == (n, n, 1, n)


def test_the_last_document_can_leave_the_index(spark, scratch):
    index = VectorIndex(spark, f"{scratch}/index")
    index.ensure(None)
    full, empty = (spark.createDataFrame([("u", t)], ["url", "text"]) for t in ("some text", ""))
    assert index.replace_documents(full).count() == 1
    assert index.replace_documents(empty).count() == 0


def test_a_second_feed_adds_only_its_own_lines(spark, scratch):
    from ringcorpus.plans.stores import write_feed_jsonl

    rows = [("http://a.test/x", 200, {"date": "Thu, 01 Jan 2026 00:00:00 GMT"}, "<title>t</title>", dt.datetime(2026, 1, 1))]
    spark.createDataFrame(rows, "url string, status int, headers map<string,string>, html string, captured_at timestamp").write.parquet(f"{scratch}/site_archive.parquet")
    for _ in range(2):
        write_feed_jsonl(spark, scratch, out=f"{scratch}/feeds")
    assert spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.{txt,json,jsonl}").text(f"{scratch}/feeds").count() == 2
