"""Benchmark items that leaked into documents, re-parameterised ones included.

Texts become templates: numbers, units and names turn into typed placeholders. Windows
of template words are matched by their hashes; around the places that they suggest the
item and the document are aligned word by word, past inserted and missing words. Numbers and units may change freely.
Names must correspond one to one, as when every "Anna" became "Tom", unless enough words
agree as they are written.

A capital letter at a sentence's start may belong to a name or not, so each text has two
templates, one for either reading, and a window of either may match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.session import scratch_dir

#: Template words in a window, and the least words of an item.
WINDOW = 6
#: Share of an item's template words that must agree with the document.
SHARE = 0.6
#: Shifts tried on each side of a matched window's, and agreeing words that a change of shift must gain.
NEAR, JUMP = 2, 2
NAME, NUMBER, UNIT = "\ue000", "\ue001", "\ue002"
UNITS = (
    "mm cm m km ml l g kg t s h min am pm percent euros? dollars? pounds? cents? meters? metres? kilometers? kilometres? "
    "miles? inch inches feet foot grams? kilograms? lit(?:er|re)s? seconds? minutes? hours? days? weeks? months? years?"
)


def _words(text: Column) -> tuple[Column, Column, Column]:
    """A text's words at the same places: as written, as a template, and as one with names at sentence starts."""
    # 1,250.5km is a number and a unit.
    text = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?<=\d)[.,](?=\d)|[\ue000-\ue002]", "")
    text = F.regexp_replace(text, r"(?<=\d)(?=\p{L})", " ")
    gap = r"[^\p{L}\p{N}\ue000-\ue002]+"

    def split(text: Column) -> Column:
        return F.array_remove(F.split(text, gap), "")

    def template(names: str) -> Column:
        out = F.regexp_replace(F.lower(F.regexp_replace(text, names, NAME)), r"\p{N}+", NUMBER)
        return split(F.regexp_replace(out, rf"{NUMBER} (?:{'|'.join(UNITS.split())})(?!\p{{L}})", f"{NUMBER} {UNIT}"))

    # A capital letter after another word, not after a sentence's end; then any that starts a word.
    return split(F.lower(text)), template(r"\p{Lu}(?<=[\p{L}\p{N},;] .)\p{Ll}+"), template(r"(?<!\p{L})\p{Lu}\p{Ll}+")


def _ordinary(word: Column) -> Column:
    return ~word.isin(NAME, NUMBER, UNIT)


def _windows(texts: DataFrame, raw: str, first: str, second: str) -> DataFrame:
    """``at`` and ``hash`` of both templates' windows, in place of the words.

    A window of nothing but placeholders, as in any table of numbers, counts as written.
    """
    last = F.size(first) - WINDOW
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    part = lambda words, i: F.slice(words, i + 1, WINDOW)
    telling = lambda words, i: _ordinary(F.get(words, i)) | F.exists(part(words, i), _ordinary)
    window = lambda words, i: F.when(telling(words, i), F.xxhash64(part(words, i))).otherwise(F.xxhash64(part(raw, i)))
    both = F.transform(starts, lambda i: F.struct(i.alias("at"), window(first, i).alias("_1"), window(second, i).alias("_2")))
    keys = [name for name in texts.columns if name not in (raw, first, second)]
    hashes = F.when(F.col("_1") == F.col("_2"), F.array("_1")).otherwise(F.array("_1", "_2"))
    return texts.select(*keys, F.inline(both)).select(*keys, "at", F.explode(hashes).alias("hash"))


def _aligned() -> Column:
    """The document's word for each word of the item, or -1, on the best path through ``shifts``."""

    def step(paths: Column, i: Column) -> Column:
        def extend(path: Column, best: Column, shift: Column) -> Column:
            jump = F.struct((best["score"] - JUMP).alias("score"), best["written"].alias("written"), best["path"].alias("path"))
            came, at = F.greatest(path, jump), i + shift
            written = F.coalesce(F.get("item_raw", i) == F.get("raw", at), F.lit(False))
            agrees = written | F.coalesce(F.get("item", i) == F.get("words", at), F.lit(False))
            return F.struct(
                (came["score"] + agrees.cast("int")).alias("score"),
                (came["written"] + written.cast("int")).alias("written"),
                F.concat(came["path"], F.array(F.when(agrees, at).otherwise(-1))).alias("path"),
            )

        # The best path so far is taken once for all shifts.
        best = F.array(F.array_max(paths))
        return F.get(F.transform(best, lambda b: F.transform(paths, lambda path, k: extend(path, b, F.get("shifts", k)))), F.lit(0))

    empty = F.struct(F.lit(0).alias("score"), F.lit(0).alias("written"), F.array().cast("array<int>").alias("path"))
    start = F.transform("shifts", lambda _: empty)
    return F.aggregate(F.sequence(F.lit(0), F.size("item") - 1), start, step, F.array_max)["path"]


def _name(raw: str, inner: str, at: Column) -> Column:
    """The word at a place with the names beside it: one name may have several words."""
    beside = F.filter(F.array(at - 1, at + 1), lambda i: F.get(inner, i) == NAME)
    return F.transform(F.concat(F.array(at), beside), lambda i: F.get(raw, i))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, first word ``at``, agreeing ``share`` and filled ``slots`` of every leaked item.

    ``at`` is the place in the document, from 0, where the best alignment puts the
    item's start. The share must also be reached by the item's ordinary words alone, or by
    words that agree as written. Null or empty texts match nothing, nor do items of fewer than
    six words, which ordinary prose may hold by chance. Repeated rows of either
    table give one result.
    """
    raw, inner, template = _words(F.col("text"))
    items = benchmark.select("item_id", raw.alias("item_raw"), inner.alias("item_inner"), template.alias("item")).distinct()
    items = items.where(F.size("item") >= WINDOW)
    folder = scratch_dir(docs.sparkSession, "leaks")
    # Written first, so that the planner knows its size and chooses the join by it.
    searched = items.select("item_id", F.size("item").alias("length"), "item_raw", "item_inner", "item")
    _windows(searched, "item_raw", "item_inner", "item").write.parquet(f"{folder}/windows")
    windows = docs.sparkSession.read.parquet(f"{folder}/windows").withColumnRenamed("at", "item_at")

    text_id = F.xxhash64("text").alias("text_id")
    cut = docs.where("text is not null").select("doc_id", text_id, raw.alias("raw"), inner.alias("inner"), template.alias("words"))
    hits = _windows(cut, "raw", "inner", "words").join(windows, "hash")
    places = hits.select("doc_id", "text_id", "item_id", "length", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    places.write.parquet(f"{folder}/places")
    places = docs.sparkSession.read.parquet(f"{folder}/places")

    named = docs.where("text is not null").select(F.col("doc_id").alias("of_doc"), text_id.alias("of_text"), "text")
    same_row = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_id") == F.col("of_text"))
    # Spans of two item lengths overlap by one, so shifts up to an item's length apart share a span.
    span = F.floor(F.col("shift") / F.col("length"))
    spans = places.withColumn("span", F.explode(F.array(span - 1, span))).groupBy("doc_id", "text_id", "item_id", "length", "span")
    near = F.flatten(F.transform(F.collect_set("shift"), lambda s: F.sequence(s - NEAR, s + NEAR)))
    spans = spans.agg(F.array_sort(F.array_distinct(near)).alias("shifts"))
    wanted = spans.groupBy("doc_id", "text_id").agg(F.collect_set(F.struct("item_id", "shifts")).alias("places"))
    found = named.join(wanted, same_row).select("doc_id", raw.alias("raw"), inner.alias("inner"), template.alias("words"), "places")
    compared = found.select("doc_id", "raw", "inner", "words", F.inline("places")).join(items, "item_id")

    pairs = F.filter(F.transform(_aligned(), lambda at, i: F.struct(i.alias("i"), at.alias("at"))), lambda pair: pair["at"] >= 0)
    compared = compared.withColumn("pairs", pairs).withColumn("share", F.size("pairs") / F.size("item"))
    as_written = lambda pair: F.struct(F.get("item_raw", pair["i"]).alias("item"), F.get("raw", pair["at"]).alias("doc"))
    slots = F.filter("pairs", lambda pair: ~_ordinary(F.get("item", pair["i"])))
    # A word at a sentence's start is known as a name if it is one elsewhere in the item.
    known = F.filter("item_raw", lambda _, i: F.get("item_inner", i) == NAME)
    names = F.filter("pairs", lambda pair: F.array_contains("known", F.get("item_raw", pair["i"])))
    both = lambda pair: F.struct(
        as_written(pair).alias("word"),
        _name("item_raw", "item_inner", pair["i"]).alias("item"),
        _name("raw", "inner", pair["at"]).alias("doc"),
    )
    compared = compared.where(F.col("share") >= SHARE).withColumn("known", known).withColumns(
        {
            "filled": F.array_distinct(F.transform(slots, as_written)),
            "names": F.array_distinct(F.transform(names, both)),
            "written": F.size(F.filter("pairs", lambda pair: as_written(pair)["item"] == as_written(pair)["doc"])) / F.size("item"),
        }
    )
    clash = lambda a, b: ((a["word"]["item"] == b["word"]["item"]) & ~F.arrays_overlap(a["doc"], b["doc"])) | (
        (a["word"]["doc"] == b["word"]["doc"]) & ~F.arrays_overlap(a["item"], b["item"])
    )
    one_to_one = ~F.exists("names", lambda a: F.exists("names", lambda b: clash(a, b)))
    # Numbers agree with any numbers, so the words between them must be the item's too.
    worded = (F.size("pairs") - F.size(slots)) >= F.greatest(F.lit(1), SHARE * F.size(F.filter("item", _ordinary)))
    first = F.get("pairs", F.lit(0))
    best = F.max(F.struct("share", (first["i"] - first["at"]).alias("before"), F.size("filled").alias("slots"))).alias("best")
    return (
        compared.where(one_to_one & worded | (F.col("written") >= SHARE))
        .groupBy("doc_id", "item_id")
        .agg(best)
        .select("doc_id", "item_id", (-F.col("best.before")).alias("at"), "best.share", "best.slots")
    )
