"""Secrets in texts, found by patterns and by sliding-window entropy.

Besides strings of known form, keys and tokens stand out because their
characters are spread evenly.  Long strings without spaces are candidates.  A
window slides over each; the count of every character in it is updated by the
one that enters and the one that leaves, and Shannon's entropy follows from the
two changed counts.  A candidate whose highest entropy passes the bound of its
character class is a secret, unless an allow-list pattern matches it or it
consists of words, which the frequencies of its letters tell.

Everything is made of Spark's own functions.  Positions are in characters.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tables import in_one_column

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "entropy")
WINDOW = 20
#: For each character class: the pattern of the whole candidate and the least
#: entropy in bits a character, of at most log2(WINDOW) = 4.32.  Of random
#: strings of one window, at most one in a hundred has less.
CLASSES = (
    (r"^[0-9]+$", 2.5),
    (r"^[0-9a-fA-F-]+$", 2.9),
    (r"^([a-z+/_=-]+|[A-Z+/_=-]+)$", 3.2),
    (r"^([a-z0-9+/_=-]+|[A-Z0-9+/_=-]+)$", 3.4),
    (r"^[A-Za-z0-9+/_=-]+$", 3.5),
)
#: Long strings that are no secrets: UUIDs, dates and times, digits counted up, examples.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}.*$",
    r"^(19|20)[0-9]{2}(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9][0-9]*$",
    r"^[0-9]*(0123456789|1234567890)[0-9]*$",
    r"(?i)^.*example.*$",
)
#: What words joined by dashes and file paths do not have: a number that is
#: long, comes first or touches a letter.
NOT_JOINED = r"^[0-9]|[0-9]{5}|[A-Za-z][0-9]|[0-9][A-Za-z]"
#: Percentages of the letters a to z in English prose.
LETTERS = (8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.77, 4.0, 2.4, 6.7, 7.5, 1.9, 0.1, 6.0, 6.3, 9.1, 2.8, 1.0, 2.4, 0.15, 2.0, 0.07)


def _placed(text: Column, found: Column, pattern: str) -> Column:
    """Start, end and text of each match, from the lengths of what lies between."""
    between = F.split(text, pattern, -1)
    step = lambda s, x: F.struct(
        (s["at"] + F.length(x["between"]) + F.length(x["found"])).alias("at"),
        F.concat(
            s["out"],
            F.array(
                F.struct(
                    (s["at"] + F.length(x["between"])).alias("start"),
                    (s["at"] + F.length(x["between"]) + F.length(x["found"])).alias("end"),
                    x["found"].alias("found"),
                )
            ),
        ).alias("out"),
    )
    none = F.array().cast("array<struct<start:int,end:int,found:string>>")
    pairs = F.arrays_zip(F.slice(between, F.lit(1), F.size(found)).alias("between"), found.alias("found"))
    start = F.struct(F.lit(0).alias("at"), none.alias("out"))
    return F.when(F.size(found) > 0, F.aggregate(pairs, start, step, lambda s: s["out"])).otherwise(none)


def highest_entropy(candidate: Column, window: int = WINDOW) -> Column:
    """The highest entropy, in bits a character, of any window of the string."""
    points = F.transform(F.split(candidate, ""), lambda c: F.greatest(F.least(F.ascii(c) - 33, F.lit(93)), F.lit(0)))
    weight = lambda n: F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)

    def slide(s: Column, i: Column) -> Column:
        into = F.element_at(s["points"], i)
        out = F.when(i > window, F.element_at(s["points"], F.greatest(i - window, F.lit(1)))).otherwise(-1)
        old_in = F.element_at(s["counts"], into + 1)
        old_out = F.when(out >= 0, F.element_at(s["counts"], F.greatest(out, F.lit(0)) + 1)).otherwise(0)
        change = F.when(into == out, 0.0).otherwise(
            weight(old_in + 1) - weight(old_in) + F.when(out >= 0, weight(old_out - 1) - weight(old_out)).otherwise(0.0)
        )
        counts = F.transform(s["counts"], lambda n, k: n + (k == into).cast("int") - (k == out).cast("int"))
        total = s["total"] + change
        here = F.when(i >= window, F.log2(F.lit(float(window))) - total / window).otherwise(0.0)
        return F.struct(s["points"].alias("points"), counts.alias("counts"), total.alias("total"), F.greatest(s["best"], here).alias("best"))

    start = F.struct(
        points.alias("points"), F.array_repeat(F.lit(0), 94).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best")
    )
    return F.aggregate(F.sequence(F.lit(1), F.length(candidate)), start, slide, lambda s: s["best"])


def _has_words(candidate: Column) -> Column:
    """Whether the letters are more likely in words than in a random string."""
    weights = F.array(*(F.lit(log2(26 * p / 100)) for p in LETTERS))
    letters = F.split(F.regexp_replace(F.lower(candidate), "[^a-z]", ""), "")
    return F.aggregate(letters, F.lit(0.0), lambda s, c: s + F.coalesce(F.get(weights, F.ascii(c) - 97), F.lit(0.0))) >= 0


def _is_secret(candidate: Column) -> Column:
    entropy, bound = highest_entropy(candidate), F.lit(None).cast("double")
    for pattern, least in reversed(CLASSES):
        bound = F.when(candidate.rlike(pattern), least).otherwise(bound)
    allowed = ~candidate.rlike(NOT_JOINED) & _has_words(candidate)
    for pattern in ALLOWED:
        allowed = allowed | candidate.rlike(pattern)
    return F.when(allowed, False).otherwise(F.coalesce(entropy >= bound, F.lit(False)))


def find_secrets(docs: DataFrame, name: str = "secrets") -> DataFrame:
    """Add a column with each text's secrets: an array of (kind, start, end),
    ordered by start and then by kind as in KINDS.

    Ends are exclusive.  ``assign`` is a named credential with a value of six
    characters or more, ``access`` an access key id, ``hex`` a long hexadecimal
    string and ``entropy`` any other string of high entropy, which does not
    overlap one of the others.  Null and empty texts have none.  A column
    that had the name is replaced; others are kept.
    """
    docs = docs.drop(name)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    names = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "entropy": CANDIDATE}
    found = docs.select("*", F.struct(*(F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(k) for k, p in names.items())).alias("_found"))
    placed = {k: _placed(text, F.col(f"_found.{k}"), p) for k, p in names.items()}
    placed["assign"] = F.filter(placed["assign"], lambda x: F.length(F.regexp_extract(x["found"], ASSIGN, 1)) >= 6)
    spans = found.select(*docs.columns, F.struct(*(c.alias(k) for k, c in placed.items())).alias("_placed"))
    tagged = lambda kind: F.transform(
        F.col(f"_placed.{kind}"), lambda x: F.struct(x["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), x["end"].alias("end"))
    )
    based = F.concat(*(tagged(k) for k in KINDS[:3]))
    with_base = spans.select(*docs.columns, "_placed", based.alias("_base"))
    free = lambda x: ~F.exists(F.col("_base"), lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))
    more = F.filter(F.col("_placed.entropy"), lambda x: F.when(free(x), _is_secret(x["found"])).otherwise(False))
    extra = F.transform(more, lambda x: F.struct(x["start"].alias("start"), F.lit(3).alias("rank"), x["end"].alias("end")))
    every = with_base.select(*docs.columns, F.array_sort(F.concat("_base", extra)).alias("_all"))
    kind = lambda rank: F.element_at(F.array(*map(F.lit, KINDS)), rank + 1)
    return every.select(
        *docs.columns,
        F.transform("_all", lambda x: F.struct(kind(x["rank"]).alias("kind"), x["start"].alias("start"), x["end"].alias("end"))).alias(name),
    )


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replace every secret in the text with a mark; all columns stay.
    Overlapping secrets share one mark.  Null and empty texts stay as they are."""
    found = find_secrets(in_one_column(docs).withColumn("text", F.col("document.text")), "_secrets")

    def cut(s: Column, x: Column) -> Column:
        new = x["start"] >= s["at"]
        part = F.substring(F.col("text"), s["at"] + 1, F.greatest(x["start"] - s["at"], F.lit(0)))
        return F.struct(F.greatest(s["at"], x["end"]).alias("at"), F.when(new, F.concat(s["out"], part, F.lit(mark))).otherwise(s["out"]).alias("out"))

    whole = F.aggregate(
        "_secrets",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        cut,
        lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))),
    )
    text = F.when(F.size("_secrets") > 0, whole).otherwise(F.col("text"))
    return found.select(*(text.alias("text") if c == "text" else F.col("document")[c].alias(c) for c in docs.columns))
