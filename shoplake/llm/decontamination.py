"""Benchmark decontamination by template windows.

Numbers, names and units become typed placeholders, so a question that was only given other figures or other people
still has the template of the original. Documents and benchmark items meet on hashed windows of template tokens;
then the slots are compared: within an occurrence, one original value must always stand for the same new value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tables import join_salted, possible_matches, stored
from shoplake.llm.text import BLANK, hashed, let, runs_of_eight

WINDOW = 8
# Placeholders start with a letter that texts hardly use and that has no upper case.
NAME, NUMBER, UNIT = "ʘname", "ʘnumber", "ʘunit"
# Units of measure and money that may be exchanged in a question.
UNITS = ("mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles", "mg", "g", "kg",
         "pound", "pounds", "ounce", "ounces", "ml", "l", "liter", "liters", "litre", "litres", "gallon", "gallons",
         "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks", "month", "months",
         "year", "years", "dollar", "dollars", "cent", "cents", "euro", "euros", "percent")


def _template(text: Column) -> Column:
    """Template tokens: words and numbers in lower case, with placeholders that no word can equal."""
    # A capitalised word that does not follow the end of a sentence is a name.
    named = F.regexp_replace(text, rf"(?<=[^.?!:{BLANK}][{BLANK}])\p{{Lu}}\p{{Ll}}+", NAME)
    units = rf"{NUMBER} (?:{'|'.join(UNITS)})(?!\p{{L}})"

    def numbered(t: Column) -> Column:
        return F.when(t.rlike(r"\d"), F.regexp_replace(F.regexp_replace(t, r"\d+", NUMBER), units, f"{NUMBER} {UNIT}")).otherwise(t)

    return _tokens(F.lower(let(named, numbered)))


def _tokens(text: Column) -> Column:
    """Runs of letters and digits."""
    return F.array_remove(F.split(text, r"[^\p{L}\p{N}]+"), "")


def _windows(rows: DataFrame, key: str, text: str, with_slots: bool) -> DataFrame:
    """(key, window[, at, slots]) for every run of eight template tokens; slots are the words behind it, from at on."""
    found = runs_of_eight(hashed(_template(F.col(text))))
    if not with_slots:
        return rows.select(key, F.explode(found).alias("window"))
    slots = let(F.struct(found.alias("windows"), _tokens(F.lower(text)).alias("words")), lambda x: F.transform(
        x["windows"], lambda window, i: F.struct(
            window.alias("window"), i.alias("at"), F.slice(x["words"], i + 1, WINDOW).alias("slots"))))
    return rows.select(key, F.inline(slots))


def _readings() -> Column:
    """Sets of matches that may form one occurrence of an item, as (kind, place) of each match.

    An occurrence has one shift between item and document, or several close ones if values have other numbers of words.
    It may also be literal, or spread over the document.
    """
    shift = F.col("at") - F.col("item_at")

    def reading(kind: int, place: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), place.cast("bigint").alias("place"))

    # Blocks are no longer than the item, so that its next occurrence lies in another one; two grids leave no edge uncovered.
    return F.array_compact(F.array(
        reading(0, F.lit(0)), F.when(F.col("slots") == F.col("item_slots"), reading(1, F.lit(0))), reading(2, shift),
        reading(3, F.floor(shift / F.col("length"))), reading(4, F.floor(shift / F.col("length") + 0.5))))


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", least_share: float = 0.3,
                       least_consistent: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark item, literally or with other numbers, names and units.

    Returns one row per document and item: doc_id, item_id, windows (distinct template windows of the item found in
    the document), share (of all its windows) and consistent (share of the item's changed slot values that always stand
    for one and the same value; 1 if there are none). A document may hold an item several times, also with different
    values: consistent is that of the best occurrence with ``least_share`` of the windows. A pair is reported if this
    reaches ``least_consistent``.

    Rows without an id or text match nothing, nor do items and texts of fewer than eight words. Repeated rows of an id
    count as one document or item. Other columns are ignored.
    """
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text"))
    items = benchmark.where(F.col(item_col).isNotNull() & F.col(item_text_col).isNotNull()).select(
        F.col(item_col).alias("item_id"), F.col(item_text_col).alias("_text"))
    # An item may repeat a template with other values, so each of them is kept.
    of_items = _windows(items, "item_id", "_text", with_slots=True).groupBy("item_id", "window", "slots").agg(F.min("at").alias("at"))
    of_items = stored(of_items, "item-windows")
    total = of_items.groupBy("item_id").agg(F.countDistinct("window").alias("total"), (F.max("at") + WINDOW).alias("length"))

    seen = possible_matches(_windows(texts, "doc_id", "_text", with_slots=False), "window", of_items, "window")
    wanted = of_items.select("window").distinct()
    touched = stored(join_salted(seen.select("doc_id", "window"), wanted, "window").select("doc_id").distinct(), "touched")

    # Only documents that share a window are read again, now with the words behind the placeholders.
    again = possible_matches(texts, "doc_id", touched, "doc_id").join(touched, "doc_id", "left_semi")
    near = possible_matches(_windows(again, "doc_id", "_text", with_slots=True), "window", of_items, "window")
    holders = of_items.select("window", "item_id", F.col("at").alias("item_at"), F.col("slots").alias("item_slots"))
    pairs = stored(join_salted(near, holders, "window"), "window-pairs")
    share = F.col("windows") / F.col("total")
    found = pairs.groupBy("doc_id", "item_id").agg(F.countDistinct("window").alias("windows")).join(total, "item_id")
    found = stored(found.where(share >= least_share), "item-pairs")

    keys = ["doc_id", "item_id", "reading"]
    read = pairs.join(found.select("doc_id", "item_id", "total", "length"), ["doc_id", "item_id"]).withColumn(
        "reading", F.explode(_readings()))
    whole = read.groupBy(*keys, "total").agg(F.countDistinct("window").alias("windows")).where(share >= least_share)
    slots = read.select(*keys, F.inline(F.arrays_zip("item_slots", "slots")))
    slots = slots.select(*keys, F.col("item_slots").alias("old"), F.col("slots").alias("new")).distinct()
    values = slots.groupBy(*keys, "old").agg(F.count("*").alias("n"), F.max(F.col("old") != F.col("new")).alias("moved"))
    steady = values.groupBy(*keys).agg(
        F.coalesce(F.avg(F.when(F.col("moved"), (F.col("n") == 1).cast("double"))), F.lit(1.0)).alias("consistent"))
    best = steady.join(whole, keys, "left_semi").groupBy("doc_id", "item_id").agg(F.max("consistent").alias("consistent"))
    return (found.join(best, ["doc_id", "item_id"]).where(F.col("consistent") >= least_consistent)
            .select("doc_id", "item_id", "windows", share.alias("share"), "consistent"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without an id stay."""
    gone = find_contamination(docs, benchmark, id_col, text_col, **options).select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs[id_col] == F.col("_gone"), "left_anti")
