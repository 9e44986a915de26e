"""Extraction jobs over built pages give the per-page rules' results."""

from __future__ import annotations

from ringcorpus.operators import extract as X


def _pages(spark, *htmls):
    return spark.createDataFrame([(f"u{i}", h) for i, h in enumerate(htmls)], "url string, html string")


def test_profile_fields_and_fights(spark):
    page = ("<title>Ana</title><h1>Ana <b>Ruiz</b></h1><p>Nickname: <b>The Wall</b><p>Division: Flyweight"
            '<div class="field--name-country"> Peru </div>'
            "<table><tr><th>Opponent</th><th>Result</th><th>Method</th><th>Round</th><th>Time</th></tr>"
            "<tr><td>Bo Li</td><td>Win</td><td>KO</td><td>Round 2</td><td>1:05</td></tr>"
            "<tr><td>Cy</td><td>Loss</td><td>Decision</td><td>3</td><td>5:00</td></tr></table>")
    rows = {r.url: r for r in X.extract_profiles(_pages(spark, page, "<p>x</p>", "")).collect()}
    a = rows["u0"]
    assert (a.name, a.nickname, a.weight_class, a.country) == ("AnaRuiz", "Nickname: The Wall", "Division: Flyweight", "Peru")
    assert [(f.opponent, f.method, f["round"], f.time) for f in a.fights] == [("Bo Li", "KO", "Round 2", "1:05")]
    assert rows["u1"].fights == [] and rows["u1"].name is None
    assert rows["u2"].fights == []


def test_clean_pages_and_fight_rows(spark):
    df = _pages(spark, "<p>a  b</p><script>x</script>",
                "<table><tr><td>A</td><td>W</td><td>Sub</td><td>Round 1</td><td>2:00</td></tr></table>")
    texts = {r.url: r.text for r in X.clean_pages(df).collect()}
    assert texts["u0"] == "a b"
    flat = X.extract_fight_rows(df).collect()
    assert [(r.url, r.pos, r.opponent) for r in flat] == [("u1", 0, "A")]


def test_page_records_defaults(spark):
    df = spark.createDataFrame([("u", {}, 200, "<p>no title</p>"), ("v", {"date": "D"}, 200, "<title> T&amp;x </title>")],
                               "url string, headers map<string,string>, status int, html string")
    got = {r.url: (r.title, r.fetched_at) for r in X.page_records(df).collect()}
    assert got == {"u": ("", ""), "v": (" T&x ", "D")}


def test_results_of_a_large_batch_are_passed_on_in_parts():
    import pyarrow as pa

    from ringcorpus.functions import html, html_udfs

    pages = pa.array(["<p>one</p>"] * html_udfs.PAGES + ["<p>last</p>", None])
    parts = [p.to_pylist() for p in html_udfs.parsed_in_parts(html.clean_text, pa.string())([pages])]
    assert parts == [["one"] * html_udfs.PAGES, ["last", ""]]
