"""Personal data, and the words around it that give it away.

Addresses and numbers are found by their form.  Each one is then an entity to
protect, and a word that keeps turning up in its texts tells a reader who or
what it was, even when the entity itself is gone.  How much a word reveals is
measured over the corpus: the pointwise mutual information of word and entity
as a share of the entity's own information.  1 means that the word occurs only
in texts with the entity.  The share is weighed by the evidence: the chance
that no word of the corpus would keep to the entity's texts as well by accident.
Words above one threshold are to be generalised, above the next removed.
Everything is an expression on DataFrames.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regrank.llm.common import let, number_rows, whole_text
from regrank.session import ensure_checkpoint_dir
from regrank.sources.tables import read_table

# Kinds in report order.  Possessive repeats and starts at the edge of a run
# find what the plain forms would, without trying every place of a long run.
KINDS = ("email", "ip", "card", "phone", "term")
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Words of three letters or more, shorter ones with a capital (Li, Ng) or in a script without capitals.
TERM = r"\p{L}{3,}|\p{Lu}\p{L}|\p{Lo}+"
# Characters on either side of an entity, and words on either side of a word,
# that tell different texts from edited copies of one.
REACH = 48
WORDS_AROUND = 4
GENERALISE_AT = 0.9
REMOVE_AT = 0.97

_BLOCK = 64


def match_places(text: Column, pattern: str) -> Column:
    """Array of (start, end, value) of a pattern's matches, in code points."""
    found = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"),
                     F.split(text, pattern, -1).alias("gap"))

    def places(f: Column) -> Column:
        # a match ends after all earlier gaps and matches; sums of whole blocks keep this short for long lists
        steps = F.zip_with(F.slice(f["gap"], 1, F.size(f["value"])), f["value"], lambda g, v: F.length(g) + F.length(v))
        return let(steps, lambda s: let(_block_sums(s), lambda blocks: F.transform(f["value"], lambda v, i: let(
            _sum(F.slice(blocks, F.lit(1), F.floor(i / _BLOCK).cast("int")))
            + _sum(F.slice(s, (F.floor(i / _BLOCK) * _BLOCK + 1).cast("int"), i % _BLOCK + 1)),
            lambda end: F.struct((end - F.length(v)).alias("start"), end.alias("end"), v.alias("value"))))))
    return let(found, places)


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, b: a + b)


def _block_sums(numbers: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.floor(F.size(numbers) / _BLOCK).cast("int")),
                       lambda k: _sum(F.slice(numbers, k * _BLOCK + 1, _BLOCK)))


def personal_data(text: Column) -> Column:
    """Array of (start, kind, end, value) of the e-mail and IP addresses, card and phone numbers, in order.

    ``kind`` is a place in ``KINDS``.  Kinds are searched apart and may overlap.
    """
    def kind(n: int, pattern: str, keep=None) -> Column:
        places = match_places(text, pattern)
        kept = F.filter(places, lambda p: keep(p["value"])) if keep else places
        return F.transform(kept, lambda p: F.struct(p["start"].alias("start"), F.lit(n).alias("kind"),
                                                    p["end"].alias("end"), p["value"].alias("value")))

    def digits(v: Column) -> Column:
        return F.regexp_replace(v, "[^0-9]", "")
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    emails = F.when(F.contains(text, F.lit("@")), kind(0, EMAIL)).otherwise(none)
    numbers = F.when(text.rlike("[0-9]"), F.concat(
        kind(1, IP, lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        kind(2, CARD, lambda v: F.length(digits(v)).between(12, 19) & F.call_function("luhn_check", digits(v))),
        F.when(F.contains(text, F.lit("+")), kind(3, PHONE, lambda v: F.length(digits(v)).between(9, 15)))
        .otherwise(none))).otherwise(none)
    return F.array_sort(F.concat(emails, numbers))


def _words(text: Column) -> Column:
    """The words of a text in small letters, without those inside e-mail addresses."""
    plain = F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, EMAIL, " @ ")).otherwise(text)
    return F.transform(F.regexp_extract_all(plain, F.lit(TERM), F.lit(0)), F.lower)


def _entities(text: Column, spans: Column) -> Column:
    """Array of (entity, name, beside): each span's entity, the name in an e-mail address, and a hash of the text beside it."""
    def entity(s: Column) -> Column:
        value = F.when(s["kind"] == 0, F.lower(s["value"])).otherwise(F.regexp_replace(s["value"], r"[^0-9.]|\.$", ""))
        first = F.greatest(s["start"] - REACH, F.lit(0))
        return F.struct(F.xxhash64(s["kind"], value).alias("entity"),
                        F.when(s["kind"] == 0, F.substring_index(value, "@", 1)).otherwise("").alias("name"),
                        F.xxhash64(F.substring(text, first + 1, s["end"] + REACH - first)).alias("beside"))
    return F.transform(spans, entity)


def revealing_words(held: DataFrame, counts: DataFrame, n_rows: int) -> DataFrame:
    """(row, term, disclosure) for the words of each text that reveal one of its entities by ``GENERALISE_AT`` or more.

    ``held`` has the texts with entities (row, text, base), ``counts`` the number
    of texts with each word of the corpus (term, n_term), ``n_rows`` that of all texts.
    """
    n_terms, n_words = counts.agg(F.count("*"), F.coalesce(F.sum("n_term"), F.lit(1))).first()
    total = F.lit(n_rows + 1.0)
    found = (held.select("row", F.size(F.array_distinct(_words(F.col("text")))).alias("size"),
                         F.explode(_entities(F.col("text"), F.col("base"))).alias("e"))
             .groupBy("row", "e.entity").agg(F.min("e.name").alias("name"), F.min("e.beside").alias("beside"), F.max("size").alias("size")))
    # share: how much of all words the entity's texts hold, so how likely a word is there by accident
    entities = found.groupBy("entity").agg(F.count("*").alias("n_entity"), (F.sum("size") / n_words).alias("share"))
    around = held.select("row", _words(F.col("text")).alias("w")).select("row", F.explode(F.transform("w", lambda t, i: F.struct(
        t.alias("term"), F.xxhash64(F.slice("w", F.greatest(i + 1 - WORDS_AROUND, F.lit(1)), F.lit(2 * WORDS_AROUND + 1))).alias("around")))).alias("t"))
    terms = around.groupBy("row", "t.term").agg(F.min("t.around").alias("around")).join(counts, "term")
    named = F.array_contains(F.split("name", r"[^\p{L}]+"), F.col("term")) | ((F.length("term") > 3) & F.contains("name", "term"))
    # pairs that cannot reach the threshold, however often they meet, are left out early
    able = ((F.col("n_term") <= F.col("n_entity") * F.pow(total / F.col("n_entity"), F.lit(1 - GENERALISE_AT)) + 1e-6)
            & (named | (n_terms * F.pow("share", F.least("n_term", "n_entity")) <= -math.log(GENERALISE_AT))))
    pairs = (found.join(entities, "entity").join(terms, "row").where(able)
             .select("row", "entity", "term", "beside", "around", "n_entity", "n_term", "share", named.alias("named")).checkpoint())
    # copies of a text, even edited ones, are one piece of evidence: texts count by how evenly they spread over surroundings
    met = (pairs.groupBy("entity", "term", "around", "beside").agg(
               F.count("*").alias("n"), *[F.first(c).alias(c) for c in ("n_entity", "n_term", "share", "named")])
           .groupBy("entity", "term", "around").agg(
               F.sum("n").alias("n"), F.min("beside").alias("beside"), *[F.first(c).alias(c) for c in ("n_entity", "n_term", "share", "named")])
           .groupBy("entity", "term").agg(
               F.sum("n").alias("n_both"), (F.pow(F.sum("n"), F.lit(2)) / F.sum(F.col("n") * F.col("n"))).alias("spread"),
               F.count_distinct("beside").alias("places"), *[F.first(c).alias(c) for c in ("n_entity", "n_term", "share", "named")]))
    kept = F.col("n_both") / F.col("n_term")
    evidence = F.least("spread", "places")
    accidents = (n_terms * F.pow(F.col("share") / kept, evidence)
                 * F.pow((1 - F.least("share", F.lit(1.0))) / F.greatest(1 - kept, F.lit(1e-9)), evidence * (1 - kept) / kept))
    told = F.log(kept * total / F.col("n_entity")) / F.log(total / F.col("n_entity"))
    revealing = (met.withColumn("disclosure", told * F.when(F.col("named"), 1.0).otherwise(F.exp(-accidents)))
                 .where(F.col("disclosure") >= GENERALISE_AT).select("entity", "term", "disclosure"))
    return pairs.select("row", "entity", "term").join(revealing, ["entity", "term"]).groupBy("row", "term").agg(
        F.max("disclosure").alias("disclosure"))


def find_private(docs: DataFrame) -> DataFrame:
    """(doc_id, row, base, terms) per row of ``docs`` (doc_id, text).

    ``base`` holds the personal data as in :func:`personal_data`, ``terms``
    the words that reveal it, as (start, kind, end, value) with the
    measure to take, ``generalise`` or ``remove``, as value.  Null and empty
    texts have neither.  ``row`` numbers the rows as :func:`number_rows` does.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = number_rows(docs.select("doc_id", whole_text().alias("text")))
    found = texts.withColumn("base", personal_data(F.col("text")))
    base = found.select("doc_id", "row", "base", F.when(F.size("base") > 0, F.col("text")).alias("text")).checkpoint()
    counts = (texts.select(F.explode(F.array_distinct(_words(F.col("text")))).alias("term"))
              .groupBy("term").agg(F.count("*").alias("n_term")).checkpoint())
    revealing = (revealing_words(base.where("text IS NOT NULL"), counts, base.count())
                 .groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("term", "disclosure"))).alias("told")))

    def places(told: Column) -> Column:
        hits = F.filter(match_places(F.col("text"), TERM), lambda t: F.map_contains_key(told, F.lower(t["value"])))
        outside = F.filter(hits, lambda t: ~F.exists("base", lambda o: (o["start"] < t["end"]) & (t["start"] < o["end"])))
        return F.transform(outside, lambda t: F.struct(
            t["start"].alias("start"), F.lit(4).alias("kind"), t["end"].alias("end"),
            F.when(told[F.lower(t["value"])] >= REMOVE_AT, "remove").otherwise("generalise").alias("value")))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    return base.join(revealing, "row", "left").select(
        "doc_id", "row", "base", F.when(F.col("told").isNotNull(), places(F.col("told"))).otherwise(none).alias("terms"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced by its kind and revealing words by ``[word]`` or nothing.

    ``docs`` is read twice and must keep its order, as a stored table does.
    Where spans overlap, the first one stands for all.
    """
    spans = find_private(docs.select("doc_id", "text")).select(
        F.col("row").alias("__row"), F.array_sort(F.concat("base", "terms")).alias("__spans"))
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def step(done: Column, s: Column) -> Column:
        sign = F.when(s["kind"] < 4, F.get(names, s["kind"])).when(s["value"] == "remove", "").otherwise("[word]")
        before = F.substring(F.col("text"), done["at"] + 1, s["start"] - done["at"])
        fresh = s["start"] >= done["at"]
        return F.struct(F.when(fresh, F.concat(done["text"], before, sign)).otherwise(done["text"]).alias("text"),
                        F.greatest(done["at"], s["end"]).alias("at"))
    clean = F.aggregate("__spans", start, step, lambda d: F.concat(d["text"], F.substring(
        F.col("text"), d["at"] + 1, F.length("text"))))
    joined = number_rows(docs, "__row").join(spans, "__row")
    return joined.withColumn("text", F.when(F.size("__spans") > 0, clean).otherwise(F.col("text"))).drop("__row", "__spans")


def document_privacy(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, with its places and those of the words that reveal it."""
    found = find_private(read_table(spark, root, "documents").select("doc_id", "text"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, n))).cast("long").alias(f"n_{k}")
              for n, k in enumerate(KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(span_text(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        span_text(F.array_sort(F.concat("base", "terms"))).alias("spans"))
