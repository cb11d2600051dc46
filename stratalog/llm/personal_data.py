"""Find personal data by fixed formats and by the phrases that introduce it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratalog.llm.tables import work_table

# Formats whose matches are certain once checked. They are written so that a long run of
# characters is tried once: a match starts where such a run does, or where the last match
# ended, and possessive quantifiers (++) never give characters back.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: A kind's matches need this in the text; it is cheaper to look for.
MARKS = {"email": "@", "ip": ".", "phone": "+"}

#: Other tokens that may identify a person: five or more digits, with a few letters in front.
OTHER = r"(?<![\w.+@-])[A-Za-z]{0,4}+-?[0-9](?:-?[0-9]){4,}+(?![\w@])"

_FAR = 2**31 - 1

SPANS = "array<struct<start:int,end:int,value:string,before:string>>"

_OCTET = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2}|(?<=0))"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _parts(whole: Column) -> Column:
    """An array that isn't empty, cut into about as many parts as each part has entries."""
    step = F.ceil(F.sqrt(F.size(whole))).cast("int")
    return F.transform(F.sequence(F.lit(0), F.size(whole) - 1, step), lambda at: F.slice(whole, at + 1, step))


def running(values: Column, merge: Callable[[Column, Column], Column], start: int = 0) -> Column:
    """For each whole number of an array, all earlier ones merged, like running sums.

    Growing an array by one entry copies it, so the array is cut into as many parts as each
    part has entries: a hundred thousand entries cost some hundred times less that way.
    """
    first = F.lit(start)

    def scan(part: Column, before: Column) -> Column:
        state = F.struct(before.alias("last"), F.array().cast("array<int>").alias("out"))
        return F.aggregate(part, state, lambda s, x: F.struct(merge(s["last"], x).alias("last"),
                                                              F.concat(s["out"], F.array(s["last"])).alias("out")), lambda s: s["out"])

    def merged(parts: Column) -> Column:
        before = scan(F.transform(parts, lambda part: F.aggregate(part, first, merge)), first)
        return F.flatten(F.zip_with(parts, before, scan))

    return _let(values, lambda whole: F.when(F.size(whole) > 0, _let(_parts(whole), merged)).otherwise(F.array().cast("array<int>")))


def _luhn(digits: Column) -> Column:
    """Whether the digits' checksum is right: every second one from the end counts double."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int") * (F.lit(2) - i % 2)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$")
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _known_wrong(kind: str, value: Column) -> Column:
    """Whether a match surely isn't personal data: it looks like it, but can't be right."""
    if kind == "card":
        return F.length(F.regexp_replace(value, "[^0-9]", "")).between(14, 19) & ~_valid(kind, value)
    return ~_valid(kind, value)


def _checked(kind: str, order: int) -> Column:
    """The matches in column ``kind`` that are valid, marked with the kind's number."""
    fields = ("end", "value", "before")
    return F.transform(F.filter(kind, lambda x: _valid(kind, x["value"])), lambda x: F.struct(
        x["start"].alias("start"), F.lit(order).alias("kind"), *[x[name].alias(name) for name in fields]))


def matches(text: Column, pattern: str, mark: str | None = None) -> Column:
    """All matches of a pattern, leftmost and not overlapping, with their places.

    An array of ``start``, ``end`` (exclusive, in code points), ``value`` and the up to three
    words ``before`` it. Splitting the text at the matches gives the gaps between them; running
    sums of the lengths of both are the places.
    """
    def place(part: Column, at: Column) -> Column:
        start = at + F.length(part["gap"])
        before = F.lower(F.regexp_extract(F.substring(part["gap"], -80, 80), r"(\S+\s+\S+\s+\S+)\s*$", 1))
        return F.struct(start.alias("start"), (start + F.length(part["value"])).alias("end"), part["value"].alias("value"),
                        before.alias("before"))

    parts = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1),
                       lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
    length = lambda part: F.length(part["gap"]) + F.coalesce(F.length(part["value"]), F.lit(0))
    found = _let(parts, lambda all_: F.filter(F.zip_with(all_, running(F.transform(all_, length), lambda a, b: a + b), place),
                                              lambda x: x["value"].isNotNull()))
    some = text.rlike(pattern) if mark is None else F.when(text.contains(mark), text.rlike(pattern))
    return F.when(some, found).otherwise(F.array().cast(SPANS))


def _apart(others: Column, base: Column) -> Column:
    """Those of ``others`` that no span of ``base`` overlaps, in one sweep over all by start."""
    tagged = lambda spans, is_base: F.transform(spans, lambda x: F.struct(x["start"].alias("start"), F.lit(is_base).alias("is_base"), x.alias("one")))
    # The latest end of a base span before each place, and the earliest start of one after it.
    end = lambda x: F.when(x["is_base"], x["one"]["end"]).otherwise(0)
    start = lambda x: F.when(x["is_base"], x["start"]).otherwise(_FAR)

    def sweep(all_: Column) -> Column:
        ended = running(F.transform(all_, end), lambda a, b: F.greatest(a, b))
        starts = F.reverse(running(F.transform(F.reverse(all_), start), lambda a, b: F.least(a, b), _FAR))
        free = F.zip_with(F.arrays_zip(ended.alias("ended"), starts.alias("starts")), all_, lambda near, x: F.when(
            ~x["is_base"] & (near["ended"] <= x["start"]) & (near["starts"] >= x["one"]["end"]), x["one"]))
        return F.filter(free, lambda x: x.isNotNull())

    plain = F.transform(base, lambda x: F.struct(*[x[name].alias(name) for name in ("start", "end", "value", "before")]))
    return F.when((F.size(others) > 0) & (F.size(base) > 0),
                  _let(F.array_sort(F.concat(tagged(plain, True), tagged(others, False))), sweep)).otherwise(others)


def _trusted_values(found: DataFrame, min_seeds: int, min_confidence: float, rounds: int, doubt: float) -> DataFrame:
    """Values that are no format's match but stand where such matches do.

    Phrases and the values that follow them form a graph. A phrase is trusted by the share
    of personal data among its values; one that can't be judged yet counts only ``doubt``
    against it. A value is trusted by its best phrase, and supports further phrases in the
    next round.
    """
    links = [found.select(F.explode(column).alias("one")).select("one.before", "one.value", F.lit(kind).alias("kind"))
             for column, kind in (("base", "right"), ("wrong", "wrong"), ("other", "open"))]
    links = work_table(links[0].union(links[1]).union(links[2]).where("before <> ''").distinct(), "personal-links")
    trusted = None
    for _ in range(rounds):
        known = links.withColumn("trust", F.lit(0.0)) if trusted is None else links.join(trusted, "value", "left")
        good = (F.when(F.col("kind") == "right", 1.0).when(F.col("kind") == "wrong", 0.0).otherwise(F.coalesce("trust", F.lit(0.0))))
        weight = F.when(F.col("kind") == "open", F.greatest(good, F.lit(doubt))).otherwise(1.0)
        phrases = (known.groupBy("before").agg(F.sum(good).alias("support"), F.sum(weight).alias("n"))
                   .select("before", "support", (F.col("support") / (F.col("n") + 1)).alias("trust"))
                   .where((F.col("support") >= min_seeds) & (F.col("trust") >= min_confidence)))
        trusted = work_table(links.where("kind = 'open'").join(phrases.drop("support"), "before").groupBy("value")
                             .agg(F.max("trust").alias("trust")), "personal-values")
    return trusted.select("value")


def find_personal_data(documents: DataFrame, min_seeds: int = 3, min_confidence: float = 0.75,
                       rounds: int = 3, doubt: float = 0.25) -> DataFrame:
    """Spans of personal data in every whole ``text`` of ``documents``.

    E-mail and IP addresses, card numbers with a right checksum and international phone
    numbers are found by their formats. They also are seeds: three-word phrases that come
    before ``min_seeds`` different ones, and hardly before matches that can't be right (like a
    card number with a wrong checksum), are taken to introduce personal data
    (``min_confidence``). Identifiers of no known format count only ``doubt`` against a phrase. What follows such
    a phrase, and has five digits or more, is found as kind ``id``, wherever it stands.

    Returns ``doc_id, text_id, row_id, spans``, one row a document; ``spans`` is an array of
    ``start, kind, end, is_base`` by start and then kind in the order of ``FORMATS``. Starts
    and exclusive ends count code points. ``text_id`` and ``row_id`` are hashes of the text,
    and of id and text. A null text is an empty one and has no spans; repeated rows have the
    same ones. Only DataFrame functions are used.
    """
    text = F.coalesce("text", F.lit(""))
    kinds = [*FORMATS, "id"]
    found = documents.select("doc_id", F.xxhash64("text").alias("text_id"), F.xxhash64("doc_id", "text").alias("row_id"),
                             text.alias("_text"))
    digits = F.col("_text").rlike("[0-9]")
    none = F.array().cast(SPANS)
    found = found.select(
        "doc_id", "text_id", "row_id",
        *[(matches(F.col("_text"), pattern, MARKS.get(kind)) if kind == "email" else
           F.when(digits, matches(F.col("_text"), pattern, MARKS.get(kind))).otherwise(none)).alias(kind)
          for kind, pattern in FORMATS.items()],
        F.when(digits, matches(F.col("_text"), OTHER)).otherwise(none).alias("other"))
    base = F.concat(*[_checked(kind, i) for i, kind in enumerate(FORMATS)])
    wrong = F.concat(*[F.filter(kind, lambda x: _known_wrong(kind, x["value"])) for kind in FORMATS if kind != "email"])
    found = found.select("doc_id", "text_id", "row_id", base.alias("base"), wrong.alias("wrong"), "other")
    found = work_table(found.withColumn("other", _apart(F.col("other"), F.col("base"))), "personal-found")

    trusted = _trusted_values(found.where("size(base) + size(wrong) + size(other) > 0"), min_seeds, min_confidence, rounds,
                              doubt)
    more = (found.select("text_id", "row_id", F.explode("other").alias("one")).distinct()
            .withColumn("value", F.col("one.value")).join(trusted, "value")
            .groupBy("text_id", "row_id").agg(F.collect_list(F.struct("one.start", F.lit(len(FORMATS)).alias("kind"),
                                                                      "one.end")).alias("more")))
    plain = F.transform("base", lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end")))
    spans = F.array_sort(F.concat(plain, F.coalesce("more", F.array().cast("array<struct<start:int,kind:int,end:int>>"))))
    names = F.array(*[F.lit(kind) for kind in kinds])
    return found.join(more, ["text_id", "row_id"], "left").select(
        "doc_id", "text_id", "row_id",
        F.transform(spans, lambda x: F.struct(x["start"].alias("start"), F.element_at(names, x["kind"] + 1).alias("kind"),
                                              x["end"].alias("end"), (x["kind"] < len(FORMATS)).alias("is_base"))).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _redacted(text: Column, spans: Column) -> Column:
    """The text with ``<kind>`` in place of every span; of those that overlap, the first names the replacement.

    Finding a place in a text means to read all before it. So the text is first cut into
    parts, and each part into the gaps between its spans.
    """
    def part(gaps: Column) -> Column:
        first = gaps[0]["start"]
        tagged = lambda own: F.array_join(F.transform(gaps, lambda gap: F.concat(
            F.substring(own, gap["start"] - first + 1, gap["end"] - gap["start"]), F.lit("<"), gap["kind"], F.lit(">"))), "")
        return _let(F.substring(text, first + 1, F.element_at(gaps, -1)["end"] - first), tagged)

    # What lies between the furthest end so far and the next start is kept.
    known = running(F.transform(spans, lambda x: x["end"]), lambda a, b: F.greatest(a, b))
    gaps = F.filter(F.zip_with(spans, known, lambda x, at: F.struct(at.alias("start"), x["start"].alias("end"), x["kind"].alias("kind"))),
                    lambda gap: gap["start"] <= gap["end"])
    rest = F.substring(text, F.array_max(F.transform(spans, lambda x: x["end"])) + 1, F.length(text))
    return F.concat(F.array_join(F.transform(_let(gaps, _parts), part), ""), rest)


def redact_personal_data(documents: DataFrame, **options: float) -> DataFrame:
    """``documents`` with every span of personal data replaced by its kind, like ``<email>``.

    Overlapping spans become one replacement, named by the first. All columns and rows are
    kept, texts without personal data unchanged, null ones null. ``n_chars``, if there is
    such a column, is counted anew. ``options`` are those of :func:`find_personal_data`.
    """
    found = (find_personal_data(documents, **options).where("size(spans) > 0").select("text_id", "row_id", "spans")
             .dropDuplicates(["text_id", "row_id"]))
    rows = documents.select(F.xxhash64("text").alias("text_id"), F.xxhash64("doc_id", "text").alias("row_id"),
                            F.struct(*[f"`{c}`" for c in documents.columns]).alias("row"))
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(_redacted(F.col("row.text"), F.col("spans")))
    marked = rows.join(found, ["text_id", "row_id"], "left").select("row", F.col("spans").isNull().alias("same"), text.alias("text"))
    changed = {"text": F.col("text")}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.when(F.col("same"), F.col("row.n_chars")).otherwise(
            F.length("text").cast(documents.schema["n_chars"].dataType))
    return marked.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in documents.columns])
