"""Personal data in texts, found by boosted trees over candidate spans; DataFrame operations only.

Four kinds are looked for: email addresses, IP addresses, card numbers and phone numbers.  Strict
patterns with checks (number ranges, digit counts, check digits) find the sure cases.  Looser
patterns propose many more spans, which may overlap: numbers with a mistyped digit, phone numbers
without a country code, addresses spelled with "(at)" and "(dot)".  Each candidate is described by
a few small features of its form and its surroundings.

Nobody labels such spans, so the trees learn from the sure cases: how likely is a candidate of
this form and context to pass the strict check?  Sure cases are only a part of all true ones, and
what share of them the trees give a true case is measured on documents kept from learning.
Dividing by it calibrates the scores (positive and unlabelled learning), and a threshold per kind
selects the spans.

Features are small whole numbers, so all candidates of a corpus fall into a bounded number of
forms (``FORMS``).  Counting them is one aggregation, the trees learn from the counts of the whole
corpus, and their verdicts are a short list of forms that every task looks up.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..storage import run_dir

LOCAL = "[A-Za-z0-9._%+-]"
NAME = "[A-Za-z0-9-]"
AT, DOT = r"\x20?[(\[](?:at|AT)[)\]]\x20?", r"\x20?[(\[](?:dot|DOT)[)\]]\x20?"


@dataclass(frozen=True)
class Kind:
    """What is looked for: a mark that every text with a sure case has, the strict pattern, the
    loose one, and words that announce it."""

    name: str
    mark: str
    strict: str
    loose: str
    cue: str


# Loops are possessive and start where a run starts, so time stays linear in the text.
KINDS = [
    Kind("email", "@", rf"(?:\G|(?<!{LOCAL})){LOCAL}++@{NAME}++(?:\.{NAME}++)++",
         rf"(?:\G|(?<!{LOCAL})){LOCAL}++(?:@|{AT}){NAME}++(?:(?:\.|{DOT}){NAME}++)*+", "mail|contact|write|reach"),
    Kind("ip", ".", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
         rf"(?<![0-9])[0-9]++(?:(?:\x20?\.\x20?|{DOT})[0-9]++){{3}}", r"\bip\b|host|server|address|addr"),
    Kind("card", "", r"[0-9](?:[\x20-]?[0-9])++", r"(?<![0-9])[0-9](?:[\x20./-]?[0-9]){11,}+", "card|visa|credit|payment|pan"),
    Kind("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]", r"(?<![0-9])\(?[0-9](?:[\x20()./-]{0,2}+[0-9]){6,}+",
         "phone|call|tel|fax|mobile"),
]
FEATURES = {"digits": 8, "parts": 6, "longest": 4, "before": 4, "after": 4, "cue": 2}
FORMS = len(KINDS) * math.prod(FEATURES.values())
BLOCK = 64


def _let(value: Column, use) -> Column:
    """``use(value)``, with the value worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, nothing: Column, merge) -> Column:
    """For each entry all earlier ones merged, by blocks, so that a long array takes little more
    than linear time."""
    fold = lambda part: F.aggregate(part, nothing, merge)
    starts = lambda a: F.when(F.size(a) > 0, F.sequence(F.lit(0), (F.size(a) - 1).cast("int"), F.lit(BLOCK))).otherwise(
        F.array().cast("array<int>"))
    blocks = lambda a: F.transform(starts(a), lambda k: fold(F.slice(a, k + 1, F.lit(BLOCK))))
    within = lambda a, i: fold(F.slice(a, i - i % BLOCK + 1, i % BLOCK))
    before = lambda b, i: fold(F.slice(b, F.lit(1), F.floor(i / BLOCK).cast("int")))
    return _let(values, lambda a: _let(blocks(a), lambda b: F.transform(a, lambda _, i: merge(before(b, i), within(a, i)))))


def _later(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def _earlier(a: Column, b: Column) -> Column:
    return F.least(a, b)


def matches(text: Column, pattern: str) -> Column:
    """Every match of ``pattern``: start, end, its word, and the text on either side of it."""
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    size = lambda c: F.char_length(c).cast("long")
    steps = lambda f, g: F.transform(f, lambda word, i: size(word) + size(F.get(g, i)))
    add = lambda a, b: a + b

    def placed(f: Column, g: Column) -> Column:
        return _let(_running(steps(f, g), F.lit(0).cast("long"), add), lambda at: F.transform(f, lambda word, i: F.struct(
            (F.get(at, i) + size(F.get(g, i))).alias("start"), (F.get(at, i) + size(F.get(g, i)) + size(word)).alias("end"),
            word.alias("word"), F.right(F.get(g, i), F.lit(24)).alias("before"), F.left(F.get(g, i + 1), F.lit(1)).alias("after"))))

    return _let(found, lambda f: _let(gaps, lambda g: placed(f, g)))


def _digits(word: Column) -> Column:
    return F.regexp_replace(word, "[^0-9]", "")


def _passes(kind: Kind, word: Column) -> Column:
    """The strict check of a match of the strict pattern."""
    digits = _digits(word)
    if kind.name == "ip":
        number = lambda part: F.ltrim(part, F.lit("0"))
        return F.forall(F.split(word, r"\."), lambda p: (F.length(number(p)) < 3) | ((F.length(number(p)) == 3) & (number(p) <= "255")))
    if kind.name == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind.name == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _class(value: Column, *limits: int) -> Column:
    """How many of the rising limits the value reaches."""
    return sum((value >= limit).cast("int") for limit in limits)


def _neighbour(text: Column) -> Column:
    """What stands next to a span: nothing or a space, punctuation, a quote or sign, a letter."""
    return (F.when(text.rlike(r"^[\s|]?$"), 0).when(text.rlike(r"[.,;:!?)(]"), 1)
            .when(text.rlike(r"[A-Za-z0-9]"), 3).otherwise(2))


def _form(k: int, kind: Kind, m: Column) -> Column:
    """A candidate's features as one number below ``FORMS``."""
    parts = F.filter(F.split(m["word"], "[^0-9]+" if kind.name != "email" else rf"@|\.|{AT}|{DOT}"), lambda p: p != "")
    longest = F.array_max(F.transform(parts, F.length))
    last = F.right(F.regexp_replace(m["before"], r"\+$", " ") if kind.name == "phone" else m["before"], F.lit(1))
    values = {
        "digits": _class(F.length(_digits(m["word"])), 4, 7, 10, 12, 14, 17, 20), "parts": _class(F.size(parts), 2, 3, 4, 5, 6),
        "longest": _class(longest, 4, 8, 16), "before": _neighbour(last), "after": _neighbour(m["after"]),
        "cue": F.lower(m["before"]).rlike(kind.cue).cast("int")}
    code = F.lit(k)
    for name, size in FEATURES.items():
        code = code * size + values[name]
    return code


def _sure(kind: Kind, m: Column) -> Column:
    """Whether a loose candidate is a sure case of its kind."""
    word = F.concat(F.right(m["before"], F.lit(1)), m["word"]) if kind.name == "phone" else m["word"]
    return word.rlike(f"^(?:{kind.strict})$") & _passes(kind, word)


def _found(text: Column, strict: bool) -> Column:
    """Sure spans (start, rank, end), or candidates with their form and whether they are sure."""
    every = []
    for k, kind in enumerate(KINDS):
        if strict:
            own = F.transform(F.filter(matches(text, kind.strict), lambda m: _passes(kind, m["word"])), lambda m: F.struct(
                m["start"].alias("start"), F.lit(k).alias("rank"), m["end"].alias("end")))
            possible = text.contains(kind.mark) if kind.mark else text.rlike("[0-9]{2}|[0-9][ -][0-9]")
        else:
            own = F.transform(matches(text, kind.loose), lambda m: F.struct(
                m["start"].alias("start"), F.lit(k).alias("rank"), m["end"].alias("end"),
                _form(k, kind, m).alias("form"), _sure(kind, m).alias("sure")))
            possible = text.rlike(r"@|[(\[](?:at|AT)[)\]]") if kind.name == "email" else text.rlike("[0-9]")
        every.append(F.when(possible, own))
    shape = "array<struct<start: bigint, rank: int, end: bigint" + (">>" if strict else ", form: int, sure: boolean>>")
    return F.array_sort(F.concat(*[F.coalesce(own.cast(shape), F.array().cast(shape)) for own in every]))


def learn(candidates: DataFrame, threshold: float = 0.5) -> list[int]:
    """The forms to redact, from all candidates (form, sure, held_out)."""
    counts = candidates.groupBy("form").agg(
        *[F.count_if((F.col("sure") == sure) & (F.col("held_out") == kept)).cast("double").alias(name)
          for name, sure, kept in (("yes", True, False), ("no", False, False), ("test", True, True))])
    # At most FORMS rows, so one partition.
    rest, columns = F.col("form"), {}
    for name, size in reversed(FEATURES.items()):
        columns[name], rest = (rest % size).cast("double"), F.floor(rest / size)
    table = VectorAssembler(inputCols=["rank", *FEATURES], outputCol="features").transform(
        counts.withColumns({**columns, "rank": rest.cast("double")}).coalesce(1)).checkpoint()
    rows = table.select("rank", "features", F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("yes").alias("n")), F.struct(F.lit(0.0).alias("label"), F.col("no").alias("n"))))
        .alias("side")).select("features", "side.*").filter("n > 0")
    if rows.select("label").distinct().count() < 2:
        return []
    model = GBTClassifier(weightCol="n", maxIter=20, maxDepth=4, stepSize=0.3, minInstancesPerNode=1, seed=1).fit(rows)
    scored = model.transform(table).select(
        "form", "rank", "test", vector_to_array("probability")[1].alias("score")).collect()  # FORMS rows at most
    share = {}
    for rank in {r["rank"] for r in scored}:
        sure = [(r["test"], r["score"]) for r in scored if r["rank"] == rank and r["test"]]
        share[rank] = sum(n * s for n, s in sure) / sum(n for n, _ in sure) if sure else math.inf
    return sorted(r["form"] for r in scored if r["score"] >= threshold * share[r["rank"]])


def _apart(spans: Column) -> Column:
    """Sorted spans (start, rank, end, sure) without the added ones that overlap a sure span or one
    that starts earlier."""
    latest = lambda a: _running(F.transform(a, lambda s: s["end"]), F.lit(0).cast("long"), _later)
    nearest = lambda a: F.reverse(_running(F.reverse(F.transform(a, lambda s: F.when(s["sure"], s["start"]).otherwise(
        F.lit(2**62)))), F.lit(2**62), _earlier))
    return _let(spans, lambda a: _let(latest(a), lambda past: _let(nearest(a), lambda ahead: F.filter(
        a, lambda s, i: s["sure"] | ((s["start"] >= F.get(past, i)) & (s["end"] <= F.get(ahead, i)))))))


def find_personal_data(docs: DataFrame, threshold: float = 0.5, redact: bool = False) -> DataFrame:
    """``docs`` (doc_id, text) with the personal data of each text.

    Returns doc_id, ``sure`` and ``spans``: arrays of (start, end, kind), counted in characters,
    end exclusive, in the order of the text.  ``spans`` holds the sure ones and those that the
    trees add from ``threshold`` on; added spans overlap no other.  With ``redact``, ``redacted``
    holds the text with each span replaced by its kind in brackets.

    Null and empty texts have no spans, and a null text stays null; null ids are kept; repeated
    rows give one row each; an empty table gives no rows; a corpus without sure cases, or with
    nothing else, adds no spans; other columns play no part.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "personal-data")
    text = F.coalesce("text", F.lit(""))
    # Spans are stored once: they are read for learning and again for choosing, and are small.
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), *(["text"] if redact else []), _found(text, True).alias("sure"),
                _found(text, False).alias("loose"), (F.crc32("text") % 5 == 0).alias("held_out")).write.parquet(path)
    stored = spark.read.parquet(path)
    forms = learn(stored.select("held_out", F.explode("loose").alias("c")).select("c.form", "c.sure", "held_out"), threshold)
    chosen = F.array(*map(F.lit, forms)).cast("array<int>")
    span = lambda sure: lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"), F.lit(sure).alias("sure"))
    added = F.filter("loose", lambda c: ~c["sure"] & F.array_contains(chosen, c["form"]))
    every = _apart(F.array_sort(F.concat(F.transform("sure", span(True)), F.transform(added, span(False)))))
    names = F.array(*[F.lit(kind.name) for kind in KINDS])
    named = lambda spans: F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.get(names, s["rank"]).alias("kind")))
    found = stored.select("doc_id", *(["text"] if redact else []), named(F.col("sure")).alias("sure"), named(every).alias("spans"))
    return found.withColumn("redacted", _redacted(F.col("text"), F.col("spans"))).drop("text") if redact else found


def _redacted(text: Column, spans: Column) -> Column:
    """The text with its spans replaced; of overlapping spans the first is written."""
    past = _running(F.transform(spans, lambda s: s["end"]), F.lit(0).cast("long"), _later)
    cut = lambda a, b: F.substring(text, (a + 1).cast("int"), F.greatest(b - a, F.lit(0)).cast("int"))
    parts = _let(past, lambda p: F.transform(spans, lambda s, i: F.concat(
        cut(F.get(p, i), s["start"]), F.when(s["start"] >= F.get(p, i), F.concat(F.lit("["), s["kind"], F.lit("]"))).otherwise(""))))
    rest = F.coalesce(F.array_max(F.transform(spans, lambda s: s["end"])), F.lit(0).cast("long"))
    return F.concat(F.array_join(parts, ""), cut(rest, F.char_length(text).cast("long")))
