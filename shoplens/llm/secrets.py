"""Secrets in texts: known forms, and strings that pass a battery of randomness tests.

Known forms are assignments to names such as ``password``, cloud access keys
and long hexadecimal runs.  Any other long string with digits is tested for
being random over the alphabet of its inferred encoding: evenness of symbols
(chi-squared), runs around the middle symbol, and correlation of neighbouring
symbols.  Strings that are shown not to be random are discarded.  How much
evidence that takes is set for each length class by false-discovery control
over the whole corpus, so few real keys are among the discarded strings.

Everything is built from column expressions.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.spans import let, match_spans

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_RUN = r"[0-9a-f]{32,}"
#: Whole strings of 20 or more key characters with a digit among them.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}"
LEAST_ASSIGNED = 8
KINDS = ("assign", "access", "hex", "random")
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Encodings, the first that fits: whole-string pattern and alphabet.  Plain numbers are no keys.
ENCODINGS = (
    (r"^[0-9]+$", ""),
    (r"^[0-9a-f]+$", DIGITS + "abcdef"),
    (r"^[0-9A-F]+$", DIGITS + "ABCDEF"),
    (r"^[A-Z2-7]+$", UPPER + "234567"),
    (r"^[0-9A-Z]+$", DIGITS + UPPER),
    (r"^[0-9a-z]+$", DIGITS + LOWER),
    (r"^[0-9A-Z_-]+$", DIGITS + UPPER + "-_"),
    (r"^[0-9a-z_-]+$", DIGITS + LOWER + "-_"),
    (r"^(?=.*[a-z])(?=.*[A-Z])[0-9A-Za-z]+$", UPPER + LOWER + DIGITS),
    (r"^(?=.*[a-z])(?=.*[A-Z])[0-9A-Za-z+/]+$", UPPER + LOWER + DIGITS + "+/"),
    (r"^(?=.*[a-z])(?=.*[A-Z])[0-9A-Za-z_-]+$", UPPER + LOWER + DIGITS + "-_"),
    (r"^", UPPER + LOWER + DIGITS + "+/-_"),
)
#: Short parts before a key, such as a vendor and a purpose; the key after them is tested on its own.
PREFIXED = r"^(?:[A-Za-z0-9]{1,12}[_-])+((?=[A-Za-z+/]*[0-9])(?=[0-9+/]*[A-Za-z])[A-Za-z0-9+/]{20,})$"
#: Length classes start here; each has its own evidence limit.
LENGTH_CLASSES = (20, 32, 48, 80)
#: Share of real keys tolerated among the discarded strings.
FALSE_DISCOVERIES = 0.01
_BINS_PER_UNIT, _LAST_BIN = 20, 1000


def _two_sided(z: Column) -> Column:
    """Normal tail probability of a score in both directions (error under 0.0002)."""
    z = F.least(F.abs(z), F.lit(12.0))
    return 2 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _evidence(symbols: Column, size: Column) -> Column:
    """-log10 of the chance that random symbols (0 to size - 1) look at least this uneven or ordered."""
    n = F.size(symbols).cast("double")
    counts = F.transform(F.array_distinct(symbols), lambda s: F.size(F.filter(symbols, lambda x: x == s)))
    squares = F.aggregate(counts, F.lit(0.0), lambda total, c: total + c * c)
    uneven = (squares * size / n - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)
    above = F.size(F.filter(symbols, lambda s: s * 2 >= size)).cast("double")
    inner = F.size(symbols) - 1
    pairs = F.zip_with(F.slice(symbols, F.lit(1), inner), F.slice(symbols, F.lit(2), inner), lambda x, y: F.struct(x.alias("x"), y.alias("y")))
    changes = F.size(F.filter(pairs, lambda p: (p["x"] * 2 >= size) != (p["y"] * 2 >= size))) + 1

    def runs(above: Column) -> Column:
        return let(2 * above * (n - above) / n + 1, lambda expected: (changes - expected) / F.sqrt(
            F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(1e-9))
        ))

    middle = (size - 1) / 2
    product = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + (p["x"] - middle) * (p["y"] - middle))
    serial = product / (F.sqrt(n - 1) * (size * size - 1) / 12)
    # Fisher's combination of three tests has a closed form.
    logs = F.transform(F.array(uneven, let(above, runs), serial), lambda z: F.ln(_two_sided(z)))
    return let(-F.aggregate(logs, F.lit(0.0), lambda total, x: total + x), lambda half: (half - F.ln(1 + half + half * half / 2)) / F.ln(F.lit(10.0)))


def random_candidates(text: Column) -> Column:
    """Long strings with digits: their place, length class and evidence against randomness."""

    def alphabet(value: Column) -> Column:
        fitting = F.lit("")
        for pattern, letters in reversed(ENCODINGS):
            fitting = F.when(value.rlike(pattern), letters).otherwise(fitting)
        return fitting

    def evidence(value: Column, letters: Column) -> Column:
        places = F.transform(F.split(value, ""), lambda c: F.instr(letters, c) - 1)
        return F.when(letters != "", let(places, lambda symbols: _evidence(symbols, F.length(letters).cast("double"))))

    def shown(span: Column, key: Column) -> Column:
        group = sum((F.length(key) >= n).cast("int") for n in LENGTH_CLASSES[1:])
        against = let(alphabet(key), lambda letters: evidence(key, letters))
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), group.alias("group"), against.alias("evidence"))

    def judged(span: Column) -> Column:
        key = F.regexp_extract(span["value"], PREFIXED, 1)
        return let(F.when(key != "", key).otherwise(span["value"]), lambda key: shown(span, key))

    return F.filter(F.transform(match_spans(text, CANDIDATE), judged), lambda s: s["evidence"].isNotNull())


def evidence_limits(docs: DataFrame) -> tuple[float, ...]:
    """For each length class, the evidence from which a string counts as not random.

    Benjamini-Hochberg over every candidate of the corpus.  Only a histogram of
    fixed size reaches the driver.  Without candidates no string is discarded.
    """
    found = docs.select(F.explode(random_candidates(F.coalesce("text", F.lit("")))).alias("c")).select(
        "c.group", F.least(F.floor(F.col("c.evidence") * _BINS_PER_UNIT), F.lit(_LAST_BIN)).alias("bin")
    )
    bins: dict[int, dict[int, int]] = {}
    for row in found.groupBy("group", "bin").count().collect():
        bins.setdefault(row["group"], {})[row["bin"]] = row["count"]
    limits = []
    for group in range(len(LENGTH_CLASSES)):
        counts, limit, reached = bins.get(group, {}), float("inf"), 0
        total = sum(counts.values())
        for place in sorted(counts, reverse=True):
            reached += counts[place]
            if 10 ** (-place / _BINS_PER_UNIT) * total <= FALSE_DISCOVERIES * reached:
                limit = place / _BINS_PER_UNIT
        limits.append(limit)
    return tuple(limits)


def secret_spans(text: Column, limits: tuple[float, ...]) -> Column:
    """All secrets of a text in order: start, kind (index in ``KINDS``), end; code points, end exclusive."""
    text = F.coalesce(text, F.lit(""))

    def of_kind(spans: Column, kind: int) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))

    assigned = F.filter(match_spans(text, ASSIGNMENT), lambda s: F.length(F.regexp_extract(s["value"], ASSIGNMENT, 2)) >= LEAST_ASSIGNED)
    known = F.concat(of_kind(assigned, 0), of_kind(match_spans(text, ACCESS_KEY), 1), of_kind(match_spans(text, HEX_RUN), 2))
    limit = F.array(*[F.lit(x) for x in limits])
    random = of_kind(F.filter(random_candidates(text), lambda s: s["evidence"] < limit[s["group"]]), 3)
    return F.array_sort(F.concat(known, random))


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by a mask; overlapping ones share a mask.  Other columns stay."""
    limits = evidence_limits(docs)
    state = "struct<at:int,out:string>"
    spans = secret_spans(F.col("text"), limits)

    def step(done: Column, s: Column) -> Column:
        clean = F.substring(F.col("text"), done["at"] + 1, s["start"] - done["at"])
        longer = F.struct(s["end"].alias("at"), F.concat(done["out"], clean, F.lit(mask)).alias("out"))
        inside = F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["out"].alias("out"))
        return F.when((s["start"] < done["at"]) & (done["at"] > 0), inside).otherwise(longer)

    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out")).cast(state)
    redacted = F.aggregate(spans, first, step, lambda done: F.concat(done["out"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", secret_spans(F.col("text"), evidence_limits(docs)).alias("found"))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{KINDS[k]}") for k in range(3)]
    known = F.filter("found", lambda s: s["kind"] < 3)
    return found.select("doc_id", *counts, F.sha2(_listed(known).cast("binary"), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
