"""Column functions that parse HTML inside Arrow UDFs.

Each function parses a page once and returns only the parts its caller
needs. Results are passed on after every few pages, so a worker never holds
those of a whole batch. The UDFs are marked non-deterministic so that Catalyst evaluates each
one once per row even when later filters read its result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ringcorpus.functions import html as H
from ringcorpus.session import ship_package

FIGHT = T.StructType([
    T.StructField("opponent", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("round", T.StringType()),
    T.StructField("time", T.StringType()),
])
FIGHTS = T.ArrayType(FIGHT)

PROFILE_FIELDS = ["name", "nickname", "weight_class", "record", "stance", "reach", "height", "dob", "country"]

PROFILE = T.StructType(
    [T.StructField(f, T.StringType()) for f in PROFILE_FIELDS]
    + [T.StructField("fights", FIGHTS)]
)

PAGE = T.StructType([T.StructField("text", T.StringType())] + list(PROFILE.fields))

ANCHOR = T.StructType([
    T.StructField("href", T.StringType()),
    T.StructField("classes", T.ArrayType(T.StringType())),
    T.StructField("rel", T.StringType()),
])
ANCHORS = T.ArrayType(ANCHOR)


# Pages parsed before their results are passed on.
PAGES = 128


def _profile(root) -> dict:
    rec = H.profile(root)
    rec["fights"] = [
        {"opponent": f["opponent"], "method": f["method"], "round": f["round"], "time": f["time"]}
        for f in rec["fights"]
    ]
    return rec


def _page(root) -> dict:
    return _profile(root) | {"text": H.clean_text(root)}


def _anchors(root) -> list[dict]:
    return [{"href": href, "classes": classes, "rel": rel} for href, classes, rel in H.anchors(root)]


def parsed_in_parts(part: Callable, kind: pa.DataType) -> Callable[[Iterable[pa.Array]], Iterator[pa.Array]]:
    """A function from batches of pages to ``part`` of each parsed page, ``PAGES`` at a time."""

    def run(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        for html in batches:
            for at in range(0, len(html), PAGES):
                yield pa.array([part(H.parse(h)) for h in html.slice(at, PAGES).to_pylist()], kind)

    return run


def _udf(part: Callable, return_type: T.DataType):
    ship_package()
    parse = parsed_in_parts(part, to_arrow_type(return_type))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return parse(batches)

    return F.arrow_udf(run, return_type).asNondeterministic()


def clean_text(html: Column) -> Column:
    """Visible page text with white space collapsed; ``''`` for null html."""
    return _udf(H.clean_text, T.StringType())(html)


def page_title(html: Column) -> Column:
    """Text of the first title element, untrimmed, else ``''``."""
    return _udf(H.first_title, T.StringType())(html)


def page_profile(html: Column) -> Column:
    """Struct of the nine profile fields and the fights list (never null)."""
    return _udf(_profile, PROFILE)(html)


def page_text_and_profile(html: Column) -> Column:
    """Cleaned text plus profile from a single parse of each page."""
    return _udf(_page, PAGE)(html)


def page_anchors(html: Column) -> Column:
    """Every anchor with an href, in document order: href, classes and rel."""
    return _udf(_anchors, ANCHORS)(html)
