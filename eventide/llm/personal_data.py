"""Find personal data in texts, and blank it out.

E-mail addresses, IP addresses, card and phone numbers have a fixed form and are found
by it. They are also the seeds for finding identifiers without one: the word before a
seed is a lexical pattern, and other words that hold a digit are instances.
Patterns and instances form a graph. In each round a pattern is worth the mean
confidence of its instances, and an instance is doubted by no more than all its patterns
together. Instances trusted in one round support new patterns in the next. Instances of trusted patterns are reported as kind ``id``. Spark SQL only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import read, written

# Each form starts where its first character class begins or the last match ended, so
# a long run of such characters is read once; possessive groups need no backtracking.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LIKELY = {"email": "@", "ip": ".", "phone": "+"}  # without this character there is no match
CANDIDATE = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
ROUNDS, SUPPORT, TRUST = 3, 3, 0.6
SPAN = "array<struct<kind:string,start:int,end:int,value:string,before:string>>"


def luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    places = F.sequence(F.lit(1), F.length(digits))
    reverse = F.reverse(digits)

    def worth(i):
        digit = F.substr(reverse, i, F.lit(1)).cast("int") * (F.lit(2) - i % 2)
        return digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(places, F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _spans(kind: str, form: str) -> Column:
    """Places of all matches of ``found_<kind>`` in ``text``, with the word before each.

    The text between the matches gives their places, in code points.
    """
    gaps = F.split("text", form, -1)
    pairs = F.zip_with(gaps, F.col(f"found_{kind}"), lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    none = F.array().cast(SPAN)

    def step(state, pair):
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        lead = F.right(F.concat(state["last"], pair["gap"]), F.lit(60))  # the word before may be a match itself
        before = F.lower(F.regexp_extract(lead, r"(\S+)\s+$", 1))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
                        pair["value"].alias("value"), before.alias("before"))
        return F.struct(end.alias("at"), F.right(pair["value"], F.lit(60)).alias("last"), F.concat(state["spans"], F.array(span)).cast(SPAN).alias("spans"))

    every = F.aggregate(F.filter(pairs, lambda p: p["value"].isNotNull()),
                        F.struct(F.lit(0).alias("at"), F.lit("").alias("last"), none.alias("spans")), step, lambda state: state["spans"])
    return F.when(F.size(f"found_{kind}") > 0, F.filter(every, lambda s: _valid(kind, s["value"]))).otherwise(none)


def trusted_instances(occurrences: DataFrame) -> DataFrame:
    """``before, value`` pairs worth reporting, from ``before, value, seed``.

    Both sides of the graph are aggregated sums, so very common words are combined
    before each shuffle.
    """
    edges = written(occurrences.where("before <> ''").groupBy("before", "value").agg(F.max("seed").alias("seed")), "patterns")
    belief = edges.select("value", F.col("seed").cast("double").alias("belief")).groupBy("value").agg(F.max("belief").alias("belief"))
    for _ in range(ROUNDS):
        patterns = (edges.join(belief, "value").groupBy("before")
                    .agg(F.avg("belief").alias("worth"), F.count_if(F.col("belief") >= TRUST).alias("support"))
                    .where(F.col("support") >= SUPPORT).select("before", "worth"))
        belief = written(edges.join(patterns, "before", "left").groupBy("value").agg(
            F.max("seed").alias("seed"),
            F.sum(F.log(1 - F.least(F.coalesce("worth", F.lit(0.0)), F.lit(0.99)))).alias("doubt"))
            .select("value", F.when(F.col("seed"), 1.0).otherwise(1 - F.exp("doubt")).alias("belief")), "beliefs")
    return (edges.where("not seed").join(patterns.where(F.col("worth") >= TRUST), "before")
            .join(belief.where(F.col("belief") >= TRUST), "value").select("before", "value"))


def find_personal_data(documents: DataFrame, *keep: str) -> DataFrame:
    """Columns ``keep`` and ``spans`` for every row of ``documents``.

    ``spans`` holds kind, start, end (code points, end exclusive) and value, by kind (email,
    ip, card, phone, id) and start. Null and empty texts have none. Repeated rows have equal
    spans. With few seeds nothing is learned and the fixed forms remain.
    """
    text = documents.select(*[F.col(c).alias(f"kept_{c}") for c in keep], F.coalesce("text", F.lit("")).alias("text"))
    none = F.array().cast("array<string>")
    for kind, form in FORMS.items():
        found = F.regexp_extract_all("text", F.lit(form), F.lit(0))
        text = text.withColumn(f"found_{kind}", F.when(F.contains("text", F.lit(LIKELY[kind])), found).otherwise(none)
                               if kind in LIKELY else found)
    text = text.withColumn("found_id", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)))
    rows = written(text.select(
        F.monotonically_increasing_id().alias("row"), *[f"kept_{c}" for c in keep],
        F.concat(*[_spans(k, f) for k, f in FORMS.items()]).alias("spans"), _spans("id", CANDIDATE).alias("others")), "spans")

    apart = F.filter("others", lambda o: ~F.exists("spans", lambda s: (s["start"] < o["end"]) & (o["start"] < s["end"])))
    others = rows.where("size(others) > 0").select("row", F.explode(apart).alias("span"))
    seeds = rows.where("size(spans) > 0").select(F.explode("spans").alias("span"))
    occurrences = seeds.select("span.before", "span.value", F.lit(True).alias("seed")).union(
        others.select("span.before", "span.value", F.lit(False)))
    trusted = trusted_instances(occurrences)
    learned = (others.select("row", "span", "span.before", "span.value").join(trusted, ["before", "value"])
               .groupBy("row").agg(F.sort_array(F.collect_list("span")).alias("learned")))
    return rows.join(learned, "row", "left").select(
        *[F.col(f"kept_{c}").alias(c) for c in keep],
        F.concat("spans", F.coalesce("learned", F.array().cast(SPAN))).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans the
    first gives the name and the rest of the others goes too."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state, s):
        between = F.substr(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        label = F.when(s["start"] >= state["at"], F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["out"], between, label).alias("out"))

    done = F.aggregate(ordered, start, step, lambda s: F.concat(s["out"], F.substr(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_personal_data(read(spark, data_dir, "documents"), "doc_id")
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[of(k) for k in FORMS],
                        F.sha2(places(F.filter("spans", lambda s: s["kind"] != "id")), 256).alias("base_sha256"),
                        places(F.col("spans")).alias("spans"))
