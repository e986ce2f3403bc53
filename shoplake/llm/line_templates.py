"""Recurring lines found with a fixed-depth template tree.

Every line descends by its number of tokens and its leading tokens; digits count as a variable field throughout. The
leaves hold the first and the second half of the line, so lines that differ in a field without digits still meet in
the half that has none. Short lines and lines that are mostly numbers only meet their equals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tables import join_salted, possible_matches, stored
from shoplake.llm.text import BLANK, hashed, let, words

LEADING = 3
# Stands for any run of digits.
FIELD = "<*>"


def _leaves(line: Column, masked: Column, number: Column, least_tokens: int) -> Column:
    """The line's position, token count and two leaves; NULL for a short line without letters, such as a bracket or a rule.

    ``masked`` is the line with fields for its numbers. If it has fewer than ``least_tokens`` tokens, or if most of them
    have no letter, both leaves hold all of the original line.
    """

    def place(tokens: Column) -> Column:
        n = F.size(tokens)
        half = F.floor(n / 2).cast("int")
        path = F.xxhash64(n, F.slice(tokens, 1, LEADING))
        worded = ~masked.contains(FIELD) | (2 * F.regexp_count(masked, F.lit(rf"\p{{L}}[^{BLANK}]*")) > n)

        def leaves(front: Column, back: Column) -> Column:
            return F.struct(number.cast("int").alias("line"), n.alias("tokens"), front.alias("front"), back.alias("back"))

        template = let(path, lambda p: leaves(F.xxhash64(p, F.slice(tokens, F.lit(1), half)),
                                              F.xxhash64(p, F.slice(tokens, half + 1, n), F.lit(1))))
        exact = let(F.xxhash64(words(line)), lambda whole: leaves(whole, F.xxhash64(whole, F.lit(1))))
        return F.when(n < least_tokens, F.when(masked.rlike(r"\p{L}"), exact)).when(worded, template).otherwise(exact)

    return let(hashed(words(masked)), place)


def _contents(met: DataFrame) -> DataFrame:
    """(_doc, content) for the documents of ``met``, their lines that share a leaf with others; copies have equal content.

    A document with a line of its own is like no other. Where every line is shared, those that the fewest documents hold
    tell what it is about: copies stay copies when each stands among other common lines.
    """
    holders = met.select("leaf", "_doc").distinct().groupBy("leaf").agg(F.count("*").alias("held"))
    lines = join_salted(met.select("_doc", "of", "own", "leaf"), holders, "leaf").groupBy("_doc", "own").agg(
        F.max("of").alias("of"), F.max("held").alias("held"))
    known = lines.groupBy("_doc").agg(F.max("of").alias("of"), F.collect_list(F.struct("held", "own")).alias("lines"))
    rarest = F.transform(F.filter("lines", lambda x: x["held"] == F.array_min("lines")["held"]), lambda x: x["own"])
    return known.select("_doc", F.when(F.size("lines") < F.col("of"), F.xxhash64("_doc", F.lit(1))).otherwise(
        F.xxhash64(F.sort_array(rarest))).alias("content"))


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_tokens: int = 8,
                         long_line: int = 20, long_line_docs: int = 2, short_line_docs: int = 10,
                         field_docs: int = 10, brief_line_docs: int = 20) -> DataFrame:
    """``docs`` without lines whose template recurs across documents, plus dropped_lines (their number).

    A template recurs if both halves occur in ``long_line_docs`` documents (for lines of ``long_line`` tokens or more)
    or in ``short_line_docs`` documents; or, for the former lines, if one half does so in ``field_docs`` documents.
    Lines that are mostly numbers recur only with equal numbers. The document with the smallest id keeps its line. Lines of fewer than ``least_tokens`` tokens
    recur if ``brief_line_docs`` documents hold them unchanged; those without letters always stay.

    A recurrence only counts when the documents differ otherwise: lines of documents that are copies as a whole are
    left to document-level deduplication. Documents are copies if all their lines recur and the rarest of them are the same.

    NULL and empty texts stay as they are, as do rows without an id. Repeated rows of an id count as one document
    and are treated alike. Other columns pass through; one named dropped_lines is replaced.
    """
    docs = docs.drop("dropped_lines")
    lines = F.split(F.col(text_col), "\n", -1)
    masked = F.split(F.regexp_replace(F.col(text_col), r"\d+", FIELD), "\n", -1)
    rows = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(id_col).alias("_doc"), let(
        masked, lambda m: let(lines, lambda raw: F.struct(
            F.size(F.array_distinct(hashed(F.filter(m, lambda line: line.rlike(f"[^{BLANK}]"))))).alias("of"),
            F.transform(m, lambda line, i: F.struct(F.xxhash64(line).alias("own"), _leaves(F.get(raw, i), line, i, least_tokens).alias(
                "at"))).alias("lines")))).alias("d"))
    found = rows.select("_doc", F.col("d.of").alias("of"), F.explode("d.lines").alias("l")).where("l.at IS NOT NULL")
    found = stored(found.select("_doc", "of", "l.own", "l.at.line", "l.at.tokens", "l.at.front", "l.at.back"), "line-leaves")

    halves = found.select("_doc", "of", "own", "line", "tokens", F.explode(F.array("front", "back")).alias("leaf"))
    leaves = halves.groupBy("leaf").agg(F.min("_doc").alias("first"), F.max("_doc").alias("last"))
    shared = stored(leaves.where("first <> last").select("leaf", "first"), "leaves")
    met = stored(join_salted(possible_matches(halves, "leaf", shared, "leaf"), shared, "leaf"), "shared-lines")

    # However often a document repeats a line, it counts once; and documents with the same content count as one.
    often = met.join(_contents(met), "_doc").groupBy("leaf").agg(F.countDistinct("content").alias("n")).where("n > 1")
    later = join_salted(met.where(F.col("_doc") > F.col("first")), stored(often, "recurring-leaves"), "leaf")
    line = later.groupBy("_doc", "line", "tokens").agg(F.countDistinct("leaf").alias("halves"), F.min("n").alias("least"),
                                                       F.max("n").alias("most"))
    whole = (F.col("halves") == 2) & (F.col("least") >= F.when(F.col("tokens") >= long_line, long_line_docs)
                                      .when(F.col("tokens") >= least_tokens, short_line_docs).otherwise(brief_line_docs))
    recurring = line.where(whole | ((F.col("tokens") >= long_line) & (F.col("most") >= field_docs)))
    gone = recurring.groupBy("_doc").agg(F.collect_set("line").alias("_gone"))

    joined = docs.join(gone, docs[id_col] == F.col("_doc"), "left")
    left = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("_gone", i)), "\n")
    text = F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(left)
    return joined.select(*[text.alias(c) if c == text_col else docs[c] for c in docs.columns],
                         F.coalesce(F.size("_gone"), F.lit(0)).alias("dropped_lines"))
