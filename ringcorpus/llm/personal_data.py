"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Well-formed data is found by exact formats (``certain_spans``). Data in other spellings, such as
``ana (at) example.com`` or a phone number without its plus sign, is found in three steps: generators
with high recall propose spans, which may overlap; boosted trees judge each by its format and its
surroundings; and a threshold for each kind, set on rows that the trees did not see, selects those to
redact. The trees learn from the corpus itself: well-formed spans, and the same spans respelled, are
examples of personal data; every other proposal is an example of what is not. Trees and thresholds are learned from
all texts; well-formed spans of a rare kind count in several spellings.

Spans are in code points, the end exclusive. Null and empty texts have none. Texts are read whole;
repeated rows get equal results. A corpus without well-formed data to learn from gets the certain
spans only.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringcorpus.llm import boosting
from ringcorpus.llm.boosting import Boosted, Examples
from ringcorpus.session import materialize

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Proposals: an "at" in any spelling with a host after it; numbers with signs between them.
AT = re.compile(r" ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]++(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]++)*")
DOTTED = re.compile(r"(?<![0-9])[0-9]{1,4}(?: ?\. ?[0-9]{1,4}){3}(?![0-9])")
NUMBER = re.compile(r"[+(]?(?<![0-9])[0-9](?:[ ()./-]{0,2}[0-9]){6,24}(?![0-9])")
MARK = re.compile(r"[0-9@]|[(\[]at[)\]]")
PRECISION = 0.98
#: A kind with fewer examples of personal data is rare. Fewer than ENOUGH count as often as makes that number.
RARE, ENOUGH = 100, 60
#: Distinct examples that one task sums up.
PART = 100_000
#: Labels of examples: no personal data, personal data, and its further spellings, which count for rare kinds.
OTHER, PERSONAL, RESPELLED = 0, 1, 2


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def only_digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def local_part(text: str, at: int, least: int) -> int:
    """Where the name before an "at" begins."""
    start = at
    while start > least and text[start - 1] in LOCAL:
        start -= 1
    return start


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """Well-formed personal data as (kind, start, end), by kind and start."""
    out, last = [], 0
    for m in DOMAIN.finditer(text):
        if (start := local_part(text, m.start(), last)) < m.start():
            last = m.end()
            out.append((0, start, last))
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            out.append((1, *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() < 40 and 13 <= len(d := only_digits(m[0])) <= 19 and luhn(d):
            out.append((2, *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= len(only_digits(m[0])) <= 15:
            out.append((3, *m.span()))
    return out


def proposals(text: str) -> list[tuple[int, int, int]]:
    """Everything that may be personal data, as (kind, start, end)."""
    out = [(0, s, m.end()) for m in AT.finditer(text) if (s := local_part(text, m.start(), 0)) < m.start()]
    out += [(1, *m.span()) for m in DOTTED.finditer(text)]
    numbers = [m.span() for m in NUMBER.finditer(text)]
    return out + [(kind, a, b) for kind in (2, 3) for a, b in numbers]


def features(text: str, kind: int, start: int, end: int) -> list[int]:
    """Format of a span, then its surroundings, as whole numbers; large ones count as the largest that the trees know."""
    span, before, after = text[start:end], text[max(0, start - 24): start], text[end: end + 24]
    digits, groups = only_digits(span), [len(g) for g in re.findall(r"[0-9]+", span)] or [0]
    host = re.split(r"@|\(at\)|\[at\]", span)[-1]
    labels = re.findall(r"[A-Za-z0-9-]+", host.replace("(dot)", ".").replace("[dot]", "."))
    found = [len(span), len(digits), len(groups), max(groups), min(groups), groups[0], groups[-1], len(set(digits)), luhn(digits) if digits else 0,
            all(int(g) <= 255 for g in re.findall(r"[0-9]+", span)[:9]), span.count(" "), span.count("-"), span.count("."), "(" in span,
            len(labels), len(labels[-1]) if labels else 0, labels[-1].isalpha() if labels else 0,
            before[-1:].isalnum(), after[:1].isalnum(), before[-1:] in tuple("=:\"'#/"), after[:1] in tuple("=:\"'#/"),
            sum(c.isdigit() for c in before), sum(c.isdigit() for c in after), len(before.split(" ")[-2]) if before.count(" ") > 1 else 0]
    return [min(int(v), boosting.VALUES - 1) for v in found]


def respelled(kind: int, span: str) -> str:
    """Well-formed data as people also write it."""
    if kind == 0:
        return span.replace("@", " (at) " if len(span) % 2 else " [at] ")
    if kind == 1:
        return span.replace(".", " . ")
    if kind == 2:
        digits = only_digits(span)
        return ".".join(digits[i: i + 4] for i in range(0, len(digits), 4))
    return span.lstrip("+")


def spellings(kind: int, span: str) -> list[str]:
    """Further ways to write well-formed data, for kinds with few examples."""
    if kind == 0:
        name, host = span.split("@")
        return [name + at + host for at in (" (at) ", " [at] ", "(at)", " @ ")] + [f"{name} (at) {host.replace('.', ' (dot) ')}"]
    if kind == 1:
        return [span.replace(".", dot) for dot in (" . ", ". ", " .")]
    digits = only_digits(span)
    if kind == 2:
        return [sign.join(digits[i: i + 4] for i in range(0, len(digits), 4)) for sign in (".", "/", " ", "  ")]
    return [span[1:], span[1:].replace(" ", "."), span[1:].replace("-", " "), digits]


def examples(text: str) -> list[tuple[int, int, list[int]]]:
    """(kind, label, features) of a text's proposals and of its certain spans, as they stand and respelled."""
    certain = certain_spans(text)
    out = []
    for kind, a, b in proposals(text):
        over = [k for k, c, d in certain if c < b and a < d]
        if not over or kind not in over:
            out.append((kind, OTHER, features(text, kind, a, b)))
    for kind, a, b in certain:
        out.append((kind, PERSONAL, features(text, kind, a, b)))
        before, after, usual = text[max(0, a - 30): a], text[b: b + 30], respelled(kind, text[a:b])
        for other in dict.fromkeys([usual, *spellings(kind, text[a:b])]):
            found = features(before + other + after, kind, len(before), len(before) + len(other))
            out.append((kind, PERSONAL if other == usual else RESPELLED, found))
    return out


def find_spans(text: str, model: dict) -> list[tuple[int, int, int, float]]:
    """All spans of a text with their scores, certain ones with score 1."""
    if not MARK.search(text):
        return []
    out = [(*s, 1.0) for s in certain_spans(text)]
    taken, scored = [s[1:3] for s in out], []
    for kind, a, b in proposals(text) if model else []:
        if kind in model and not any(c < b and a < d for c, d in taken):
            score = model[kind][0].chance(features(text, kind, a, b))
            if score >= model[kind][1]:
                scored.append((min(score, 0.999999), kind, a, b))  # 1 is for certain spans
    for score, kind, a, b in sorted(scored, key=lambda s: (-s[0], s[1:])):
        if not any(c < b and a < d for c, d in taken):
            taken.append((a, b))
            out.append((kind, a, b, score))
    return sorted(out)


def train(rows: DataFrame, text: str = "text") -> dict[int, tuple[Boosted, float]]:
    """For each kind its trees and the least score to select, learned from the proposals in all texts. A third of the examples
    only sets the least score."""

    def run(values: pa.Array) -> pa.Array:
        return pa.array([[{"kind": k, "label": y, "x": bytes(x)} for k, y, x in examples(t)] for t in values.to_pylist()],
                        pa.list_(pa.struct([("kind", pa.int32()), ("label", pa.int32()), ("x", pa.binary())])))

    find = F.arrow_udf(run, "array<struct<kind:int,label:int,x:binary>>")
    found = rows.where(F.col(text).rlike(MARK.pattern)).select(F.explode(find(F.col(text))).alias("e")).select("e.*")
    found = materialize(found.groupBy("kind", "label", "x").agg(F.count("*").alias("n")))
    sizes = {(r[0], r[1]): r[2:] for r in found.groupBy("kind", "label").agg(F.sum("n"), F.count("*")).collect()}
    known = {kind: sizes[kind, PERSONAL][0] for kind in range(len(KINDS)) if (kind, PERSONAL) in sizes}
    if not known:
        return {}
    rare = [kind for kind, n in known.items() if n < RARE]
    times = {kind: -(-ENOUGH // (known[kind] + sizes.get((kind, RESPELLED), (0,))[0])) for kind in rare}
    is_rare = F.col("kind").isin(rare) & (F.col("label") != OTHER)
    often = F.coalesce(*(F.when(is_rare & (F.col("kind") == kind), n) for kind, n in times.items()), F.lit(1))
    held = F.floor((F.col("n") + F.pmod(F.xxhash64("x"), F.lit(3))) / 3)
    used = found.where(F.col("kind").isin(list(known)) & ((F.col("label") != RESPELLED) | is_rare)).withColumn("n", F.col("n") * often)
    used = used.select("kind", "x", (F.col("label") != OTHER).cast("long").alias("y"), (F.col("n") - held).alias("fitted"), held.alias("held"))

    def pack(batches):
        """The examples of each kind in one row."""
        batches = list(batches)
        for kind in known if batches else []:
            some = pa.Table.from_batches(batches).filter(pc.field("kind") == kind)
            if len(some):
                values = [b"".join(some["x"].to_pylist()), *(some[c].to_numpy().tobytes() for c in ("y", "fitted", "held"))]
                yield pa.RecordBatch.from_arrays([pa.array([kind], pa.int32()), *(pa.array([v], pa.binary()) for v in values)], ["kind", "x", "y", "fitted", "held"])

    def unpacked(row) -> Examples:
        y, fitted, held = (np.frombuffer(row[c], np.int64) for c in ("y", "fitted", "held"))
        return Examples(row["kind"], np.ascontiguousarray(np.frombuffer(row["x"], np.uint8).reshape(len(y), -1).T), y, fitted, held)

    parts = -(-sum(n for _, n in sizes.values()) // PART)
    blocks = materialize(used.coalesce(parts).mapInArrow(pack, "kind int, x binary, y binary, fitted binary, held binary")).rdd.map(unpacked)
    trees = boosting.fit(blocks)
    return {kind: (trees[kind], max(0.9, least)) for kind, least in boosting.least_chances(blocks, trees, PRECISION).items()}


def personal_spans(model: dict):
    """A column function: text to its spans, an array of (kind, start, end, score)."""
    kind = "array<struct<kind:string,start:int,end:int,score:double>>"

    def run(texts: pa.Array) -> pa.Array:
        found = [find_spans(t or "", model) for k in range(0, len(texts), 512) for t in texts.slice(k, 512).to_pylist()]
        flat = [s for spans in found for s in spans]
        columns = [pa.array([KINDS[s[0]] for s in flat], pa.string()), pa.array([s[1] for s in flat], pa.int32()), pa.array([s[2] for s in flat], pa.int32()), pa.array([s[3] for s in flat], pa.float64())]
        starts = pa.array(np.concatenate(([0], np.cumsum([len(s) for s in found]))), pa.int32())
        return pa.ListArray.from_arrays(starts, pa.StructArray.from_arrays(columns, ["kind", "start", "end", "score"]))

    find = F.arrow_udf(run, kind).asNondeterministic()
    return lambda text: find(text)


def span_text(spans: Column) -> Column:
    """Spans written as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets, such as [EMAIL]. Spans that overlap
    are covered together and named for the first."""
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(done: Column, s: Column) -> Column:
        kept = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        added = F.when(s["start"] < done["at"], done["out"]).otherwise(F.concat(done["out"], kept, F.lit("["), F.upper(s["kind"]), F.lit("]")))
        return F.struct(added.alias("out"), F.greatest(done["at"], s["end"]).alias("at"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(ordered, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))))
