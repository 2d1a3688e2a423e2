"""Secrets in texts, told from examples by who else owns them.

Patterns find candidates: values assigned to a password or key, access keys and
long hexadecimal strings, and besides them any long string that mixes letters
and digits. Over the whole corpus, every candidate's hash is then counted by
distinct repositories and distinct owners. A value that several of both carry is
a widely copied example; one that stays with a single owner looks live. Loose
candidates count as secrets (kind ``key``) only if they look live.

A credential does not become an example because its document was posted again
elsewhere. So all copies of a text, edited ones included, count as one, under a
single owner and repository. Copies are told by sketches: the least hashes of a
text's runs of three words, of which copies share some and other texts hardly any.

All work is done by DataFrame functions. Texts are read once and not shuffled to
find secrets; only hashes and positions are. Equal hashes are reduced to
distinct owners before they are counted, so a common example is no burden, and
only values that several owners carry are searched for copies.

Defined results: a null or empty text holds no secret. Rows with a null owner
or repository count as one owner or repository of their own. Positions count
code points from 0; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from roofatlas.functions.json_values import once
from roofatlas.llm import tables
from roofatlas.session import materialize

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"(AKIA[A-Z0-9]+)"
HEX = r"([0-9a-f]{24,})"
KEY = r"((?<![A-Za-z0-9])(?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])[A-Za-z0-9]{20,})"
#: Kind, pattern with the value as its group, and the least length of the value.
KINDS = [("assign", ASSIGN, 6), ("access", ACCESS, 20), ("hex", HEX, 24), ("key", KEY, 20)]
BASE_KINDS = 3
#: What every match of the kinds behind the first one holds.
LONG = "[A-Za-z0-9]{20}"
#: From so many owners and repositories on, copies of a text counted once, a value is a copied example.
EXAMPLE_OWNERS = EXAMPLE_REPOSITORIES = 2
#: Hashes in the sketch of a text.
SKETCH = 16


def totals_before(lengths: Column) -> Column:
    """For each length the sum of those before it.

    A list that grows by one is copied each time. So the lengths are added up in
    about as many blocks as a block has lengths, and then the blocks.
    """
    step = F.ceil(F.sqrt(F.size(lengths))).cast("int")
    zero = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<int>)").alias("out"))

    def add(state: Column, length: Column) -> Column:
        return F.struct((state["at"] + length).alias("at"), F.array_append(state["out"], state["at"]).alias("out"))

    def join(state: Column, block: Column) -> Column:
        moved = F.transform(block["out"], lambda before: before + state["at"])
        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["out"], moved).alias("out"))

    blocks = F.transform(F.sequence(F.lit(1), F.size(lengths), step), lambda k: F.aggregate(F.slice(lengths, k, step), zero, add))
    return F.aggregate(blocks, zero, join, lambda state: state["out"])


def matches(text: Column, number: int) -> Column:
    """All matches of a kind: array of (start, kind, end, value)."""
    _, pattern, least = KINDS[number]
    none = F.expr("cast(array() as array<struct<start: int, kind: int, end: int, value: string>>)")

    def span(pair: Column, before: Column) -> Column:
        start = before + F.length(pair["gap"])
        value = F.regexp_extract(pair["match"], pattern, 1)
        return F.struct(start.alias("start"), F.lit(number).alias("kind"), (start + F.length(pair["match"])).alias("end"), value.alias("value"))

    def placed(pairs: Column) -> Column:
        lengths = F.transform(pairs, lambda p: F.length(p["gap"]) + F.length(p["match"]))
        return F.zip_with(pairs, once(lengths, totals_before), span)

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # behind the last match, the text's end has no partner
    pairs = F.zip_with(found, F.split(text, pattern, -1), lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
    spans = once(F.filter(pairs, lambda p: p["match"].isNotNull()), placed)
    return F.when(text.rlike(pattern), F.filter(spans, lambda s: F.length(s["value"]) >= least)).otherwise(none)


def may_assign(text: Column) -> Column:
    return (text.contains(":") | text.contains("=")) & text.rlike(ASSIGN)


def spans_in(text: Column) -> Column:
    """All matches of all kinds. Most texts have none and are passed over by two quick tests."""
    assigned, *long = [matches(text, k) for k in range(len(KINDS))]
    none = F.filter(assigned, lambda s: F.lit(False))
    return F.concat(F.when(may_assign(text), assigned).otherwise(none), F.when(text.rlike(LONG), F.concat(*long)).otherwise(none))


def sketch(text: Column) -> Column:
    """The least hashes of the text's runs of three words."""
    words = F.split(F.lower(text), r"\s+")
    after = lambda n: F.slice(words, n + 1, F.size(words))
    pairs = F.zip_with(words, after(1), lambda a, b: F.xxhash64(a, b))
    return F.slice(F.sort_array(F.array_distinct(F.zip_with(pairs, after(2), lambda p, c: F.xxhash64(p, c)))), 1, SKETCH)


def candidates(docs: DataFrame, owner: str, repository: str) -> DataFrame:
    """One stored row per text: ``row``, ``doc_id``, ``spans`` with a hash of each value.

    Texts with spans also have a ``sketch`` and a ``text_hash``; owners and
    repositories are hashes.
    """
    found = docs.select("doc_id", F.xxhash64(owner).alias("owner"), F.xxhash64(repository).alias("repository"), "text", spans_in(F.coalesce("text", F.lit(""))).alias("spans"))
    held = lambda value: F.when(F.size("spans") > 0, value)
    hashed = F.transform(
        F.array_sort("spans"), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), F.sha2(s["value"], 256).alias("hash"))
    )
    told = [hashed.alias("spans"), held(sketch(F.col("text"))).alias("sketch"), held(F.sha2("text", 256)).alias("text_hash")]
    return materialize(found.select(F.monotonically_increasing_id().alias("row"), "doc_id", "owner", "repository", *told))


def widespread(works: DataFrame) -> DataFrame:
    """Each ``hash`` that enough owners and enough repositories have."""
    counts = works.groupBy("hash").agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))
    return counts.where((F.col("owners") >= EXAMPLE_OWNERS) & (F.col("repositories") >= EXAMPLE_REPOSITORIES)).select("hash")


def copied_examples(each: DataFrame) -> DataFrame:
    """Each ``hash`` of a value that is widespread even if copies of a text count once."""
    one = [F.min("owner").alias("owner"), F.min("repository").alias("repository")]
    texts = each.select("span.hash", "sketch", "owner", "repository").groupBy("hash", "sketch").agg(*one)
    texts = materialize(texts.join(widespread(texts), "hash", "left_semi"))
    marks = texts.withColumn("mark", F.explode("sketch"))
    first = marks.groupBy("hash", "mark").agg(F.min(F.col("sketch")[0]).alias("work"))
    works = marks.join(first, ["hash", "mark"]).groupBy("hash", "sketch").agg(F.min("work").alias("work"), *one)
    return widespread(works.groupBy("hash", "work").agg(*one))


def judged(found: DataFrame) -> DataFrame:
    """Per row with candidates: ``live`` and ``examples``, its spans by who else has their values.

    ``added`` has the live loose candidates that overlap no strict one.
    """
    each = found.select("row", "owner", "repository", "sketch", F.explode("spans").alias("span"))
    examples = copied_examples(each).withColumn("example", F.lit(True))
    told = each.withColumn("hash", F.col("span.hash")).join(examples, "hash", "left")
    strict, live = F.col("span.kind") < BASE_KINDS, F.col("example").isNull()
    ahead = Window.partitionBy("row").orderBy("span.start", "span.kind", "span.end").rowsBetween(Window.unboundedPreceding, -1)
    back = Window.partitionBy("row").orderBy(F.desc("span.start"), F.desc("span.kind"), F.desc("span.end")).rowsBetween(Window.unboundedPreceding, -1)
    told = told.withColumn("last_end", F.max(F.when(strict, F.col("span.end"))).over(ahead))
    told = told.withColumn("next_start", F.min(F.when(strict, F.col("span.start"))).over(back))
    free = (F.coalesce("last_end", F.lit(0)) <= F.col("span.start")) & (F.coalesce("next_start", F.col("span.end")) >= F.col("span.end"))
    spans = lambda condition, name: F.collect_list(F.when(condition, F.col("span"))).alias(name)
    return told.groupBy("row").agg(spans(live, "live"), spans(~live, "examples"), spans(live & ~strict & free, "added"))


def scan(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """``doc_id``, ``text_hash``, ``base`` spans of the three strict kinds, ``added`` ones, ``live`` and ``examples``."""
    found = candidates(docs, owner, repository)
    told = found.select("row", "doc_id", "text_hash", "spans").join(judged(found), "row", "left")
    none = F.filter("spans", lambda s: F.lit(False))
    base = F.filter("spans", lambda s: s["kind"] < BASE_KINDS)
    or_none = lambda name: F.array_sort(F.coalesce(name, none)).alias(name)
    return told.select("doc_id", "text_hash", base.alias("base"), *map(or_none, ("added", "live", "examples")))


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k, _, _ in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def redacted(docs: DataFrame, owner: str = "source", repository: str = "doc_id", mask: str = "[secret]") -> DataFrame:
    """The documents with live-looking secrets masked; examples stay as they are.

    Ids may be null or repeated: a text is masked by its own positions. Only
    texts that may hold a candidate are shuffled.
    """
    possible = F.coalesce(may_assign(F.col("text")) | F.col("text").rlike(LONG), F.lit(False))
    searched = docs.where(possible)
    found = scan(searched, owner, repository).where(F.size("live") > 0)
    spans = F.array_sort(F.concat(F.filter("live", lambda s: s["kind"] < BASE_KINDS), "added"))
    cut = found.select("doc_id", "text_hash", spans.alias("spans")).where(F.size("spans") > 0)
    cut = cut.groupBy("doc_id", "text_hash").agg(F.max("spans").alias("spans")).alias("cut")
    body, places = F.col("doc.text"), F.col("cut.spans")
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("out"))

    def hide(state: Column, s: Column) -> Column:
        piece = F.substring(body, state["at"] + 1, s["start"] - state["at"])
        return F.when(s["start"] < state["at"], F.struct(F.greatest(state["at"], s["end"]).alias("at"), state["out"].alias("out"))).otherwise(
            F.struct(s["end"].alias("at"), F.concat(state["out"], F.array(piece, F.lit(mask))).alias("out"))
        )

    rest = lambda s: F.concat(F.array_join(s["out"], ""), F.substring(body, s["at"] + 1, F.length(body)))
    text = F.when(places.isNull(), body).otherwise(F.aggregate(places, start, hide, rest)).alias("text")
    same = F.col("doc.doc_id").eqNullSafe(F.col("cut.doc_id")) & (F.sha2(body, 256) == F.col("cut.text_hash"))
    joined = searched.alias("doc").join(cut, same, "left")
    masked = joined.select(*[text if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])
    return masked.union(docs.where(~possible))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Every document's secrets: counts and positions by kind, live ones and copied examples."""
    found = scan(tables.read(spark, base, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{name}") for k, (name, _, _) in enumerate(KINDS[:BASE_KINDS])],
        F.sha2(written(F.col("base")), 256).alias("base_sha256"),
        written(F.array_sort(F.concat("base", "added"))).alias("spans"),
        F.size("live").cast("long").alias("n_live"),
        F.size("examples").cast("long").alias("n_examples"),
    )
