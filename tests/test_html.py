"""Page parsing rules: visible text, headings, labels, country, fight rows."""

from __future__ import annotations

from ringcorpus.functions import html as H


def text(doc):
    return H.clean_text(H.parse(doc))


def test_clean_text_drops_hidden_elements_and_spaces_tags():
    doc = "<title>T</title><script>x</script><style>y</style><p>a<b>b</b></p><noscript>z</noscript>"
    assert text(doc) == "T a b"


def test_clean_text_decodes_entities_and_drops_comments():
    assert text("<p>a&nbsp; &amp; b</p><!-- c -->") == "a & b"


def test_clean_text_of_empty_page():
    assert text("") == ""
    assert text(None) == ""


def test_end_tag_inside_script_stays_in_script():
    assert text("<p>a<script>if (x) { '</p>' }</script>b") == "a b"


def test_heading_joins_text_nodes_without_separator():
    assert H.heading(H.parse("<h1>Ana <b>Ruiz</b></h1>")) == "AnaRuiz"
    assert H.heading(H.parse('<div class="x hero__headline">A</div><h1>B</h1>')) == "A"
    assert H.heading(H.parse("<h1></h1>")) == ""
    assert H.heading(H.parse("<p>x</p>")) is None


def test_labels_take_the_parent_text_of_the_first_match():
    assert H.labels(H.parse("<p>Reach: <b>70</b></p>"))["reach"] == "Reach: 70"
    assert H.labels(H.parse("<dl><dt>Reach</dt><dd>70</dd></dl>"))["reach"] == "Reach"
    assert H.labels(H.parse("<p>long distance</p><p>Stance: Orthodox</p>"))["stance"] == "long distance"
    assert H.labels(H.parse("<style>p{line-height:1}</style><p>Height: 180</p>"))["height"] == "p{line-height:1}"


def test_country_by_selector_priority():
    assert H.first_by_selectors(H.parse('<i data-country="BR">Brazil</i><i class="hero__flag-title">Peru</i>')) == "Peru"
    assert H.first_by_selectors(H.parse('<i data-country="BR"></i>')) == ""
    assert H.first_by_selectors(H.parse("<p>x</p>")) is None


def _table(cells, header=""):
    tds = "".join(f"<td>{c}</td>" for c in cells)
    return f"<table>{header}<tr>{tds}</tr></table>"


def test_fight_rows():
    assert H.fights(H.parse(_table(["Bo", "Win", "KO", "Round 2", "1:05"]))) == [
        {"opponent": "Bo", "method": "KO", "round": "Round 2", "time": "1:05"}]
    header = "<tr><th>Opponent</th><th>Result</th><th>Method</th><th>Round</th><th>Time</th></tr>"
    assert H.fights(H.parse(_table(["Bo", "Win", "KO", "2", "1:05"], header))) == []
    assert len(H.fights(H.parse(_table(["Bo", "Win", "Ground and pound", "2", "1:05"])))) == 1
    assert H.fights(H.parse(_table(["Bo", "Win", "KO", "Round 2"]))) == []


def test_profile_of_a_page_without_matches():
    p = H.profile(H.parse("<p>x</p>"))
    assert p["fights"] == []
    assert all(p[f] is None for f in p if f != "fights")


def test_unclosed_paragraphs_are_repaired():
    root = H.parse("<div><p>Record 1-2-3<p>Stance: Southpaw</div>")
    found = H.labels(root)
    assert found["record"] == "Record 1-2-3"
    assert found["stance"] == "Stance: Southpaw"


def test_anchors_and_next_link():
    root = H.parse('<a rel="next" href="/p2">n</a><a class="pager__item--next" href="/p3">m</a>')
    assert H.next_link(root) == "/p2"
    assert H.next_link(H.parse('<a class="pager__item--next" href="">x</a>')) is None
