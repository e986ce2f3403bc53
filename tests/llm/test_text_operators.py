"""Operators built from SQL functions against plain Python, over small rows with odd cases."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplake.llm import decontamination, line_templates, pseudonyms, quality_ratio

DOCS = "doc_id bigint, text string, lang string, dropped_lines string, n_replaced string, score string"


def documents(spark, rows):
    """Rows of (id, text), with further columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, None, "x", "x", "x") for i, t in rows], DOCS)


ODD = [(None, "a text without an id"), (7, None), (8, ""), (9, "   \n \t"), (10, "Bo"), (10, "Bo"), (11, "long " * 30_000)]


def test_counts_match_plain_python(spark):
    run = "one two three four five six seven eight nine"
    rows = [(1, f"{run} x {run}\nsame line\nsame line\n\n\n"), (2, "# a$b é|ü <tag>"), (3, run), *ODD]
    docs = documents(spark, rows)
    found = quality_ratio.rate_quality(docs, spark.createDataFrame([(1,)], "doc_id bigint")).collect()
    assert len(found) == len(rows)

    def expected(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        places = {}
        for i in range(len(words) - 7):
            places.setdefault(tuple(words[i:i + 8]), []).append(i)
        repeated = {k for at in places.values() if len(at) > 1 for i in at for k in range(i, i + 8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
                len(repeated), failed)

    assert Counter(tuple(r)[:7] for r in found) == Counter((i, *expected(t)) for i, t in rows)
    assert not any(r.kept for r in found if r.base_failed)


def test_quality_prefers_what_trusted_documents_say(spark):
    good = " ".join(f"calm{i % 7} words{i % 5}" for i in range(40))
    bad = " ".join(f"LOUD{i % 7}!! CALL{i % 11}!!" for i in range(40))
    docs = documents(spark, [(i, good if i < 60 else bad) for i in range(120)])
    # Runs repeat in these made-up texts, so the rule on repetition is switched off.
    rated = quality_ratio.rate_quality(docs, docs.where("doc_id < 20").select("doc_id"), most_repeated=100)
    assert {r.doc_id for r in rated.where("kept").collect()} == set(range(60))


def test_pseudonyms_keep_formats_and_turn_back(spark):
    # Made-up personal values; the second card number has a wrong check digit.
    text = ("write to ann.lee42@mail.example.com or +1 (741) 555-3069, card 4111 1111 1111 1111 not 4111111111111112, "
            "born 1984-02-29, host 10.0.0.255 not 300.1.1.1, version 1.2.3")
    docs = documents(spark, [(1, text), (2, f"again: {text}"), *ODD])
    hidden = pseudonyms.replace_personal_values(docs, "key")
    first, second = (r.text for r in hidden.where("doc_id < 3").orderBy("doc_id").collect())
    assert second == f"again: {first}"
    for gone in ("ann.lee42", "555-3069", "4111 1111 1111 1111", "1984-02-29", "10.0.0.255"):
        assert gone not in first
    for left in ("@mail.example.com", "+1 (", "4111111111111112", "300.1.1.1", "version 1.2.3"):
        assert left in first
    card = re.search(r"card (\d{4} \d{4} \d{4} \d{4}) not", first)[1].replace(" ", "")
    doubled = [int(d) * 2 - 9 * (int(d) > 4) if i % 2 else int(d) for i, d in enumerate(reversed(card))]
    assert sum(doubled) % 10 == 0
    back = pseudonyms.replace_personal_values(hidden, "key", reverse=True)
    assert Counter((r.doc_id, r.text) for r in back.collect()) == Counter((r.doc_id, r.text) for r in docs.collect())
    assert pseudonyms.replace_personal_values(docs, "other").where("doc_id = 1").first().text != first


def test_phone_numbers_in_usual_formats(spark):
    # Made-up numbers.
    phones = ["+1 741-555-3069", "+49 30 12345678", "+14155550123", "+44 20 7946 0958", "+44 (0)20 7946 0958", "(741) 555-3069",
              "741-555-3069", "741.555.3069", "030 12345678", "020 7946 0958", "+1 (741) 555-3069", "(741) 555-3069 4 times", "030 12345678 2 times"]
    docs = documents(spark, [(i, f"call {phone}, or write to us") for i, phone in enumerate(phones)])
    hidden = pseudonyms.replace_personal_values(docs, "key")
    for row in hidden.collect():
        phone = phones[row.doc_id]
        assert row.n_replaced == 1 and phone not in row.text
        assert re.sub(r"\d", "0", row.text) == re.sub(r"\d", "0", f"call {phone}, or write to us")
    back = pseudonyms.replace_personal_values(hidden, "key", reverse=True)
    assert Counter((r.doc_id, r.text) for r in back.collect()) == Counter((r.doc_id, r.text) for r in docs.collect())


def test_recurring_lines_stay_in_one_document_only(spark):
    passage = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(55))
    own = ["the first story tells of a ship", "a second tale has no ship at all", "nothing else is told in this one"]
    copy = "a whole text that was copied to another document without any change in all of its twenty words and some more words"
    posts = [(20 + i, f"tale {chr(97 + i)}\nPosted on day {i} by the desk of our own daily paper to all readers who care for news from {name}")
             for i, name in enumerate(["Ann", "Bob", "Cy", "Di", "Ed", "Flo", "Gus", "Hal", "Ida", "Jo", "Kim", "Lou"])]
    docs = documents(spark, [*[(i + 1, f"{line}\n{passage}") for i, line in enumerate(own)], (4, copy), (5, copy), *posts, *ODD])
    found = {r.doc_id: r for r in line_templates.drop_recurring_lines(docs).collect()}
    assert found[1].text == f"{own[0]}\n{passage}" and found[1].dropped_lines == 0
    assert [found[i].text for i in (2, 3)] == own[1:] and found[3].dropped_lines == 1
    assert found[4].text == found[5].text == copy
    assert "Posted" in found[20].text and not any("Posted" in found[i].text for i in range(21, 32))
    assert found[7].text is None and found[8].text == "" and found[None].text == "a text without an id"
    assert line_templates.drop_recurring_lines(docs).count() == docs.count()


def test_tables_and_refrains_are_no_recurring_lines(spark):
    def rows(start, width):
        return "\n".join(" ".join(str(start * i + j * j) for j in range(width)) for i in range(1, 13))

    refrain = "oh we sail and we sail on the sea"
    docs = documents(spark, [(1, f"heights of the hills\n{rows(31, 9)}"), (2, f"depths of the lakes\n{rows(57, 9)}"),
                             (3, f"wide table\n{rows(83, 24)}"), (4, f"another wide one\n{rows(97, 24)}"),
                             (5, "\n".join([refrain, "some verse"] * 12)), (6, f"they sang\n{refrain}")])
    found = line_templates.drop_recurring_lines(docs)
    assert {r.doc_id: r.text for r in found.collect()} == {r.doc_id: r.text for r in docs.collect()}


def test_shared_passages_are_told_from_copies(spark):
    def passage(name):
        return " ".join(f"{name}{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(40))

    # Every pair shares blank lines and two passages; only the last two are copies, each with another common line.
    pairs = [(2 * i + k, "\n\n".join([passage(f"p{chr(97 + i)}"), passage(f"q{chr(97 + i)}"), passage(f'own{chr(97 + i)}{"mn"[k]}')]))
             for i in range(20) for k in (0, 1)]
    article = "\n\n".join(map(passage, ("one", "two", "three")))
    common = [(100 + i, f"{passage(f'page{chr(97 + i)}')}\n{passage(side)}") for i, side in enumerate(["left", "right"] * 3)]
    docs = documents(spark, [*[(1000 + i, t) for i, t in pairs], *common, (201, f"{article}\n{passage('left')}"),
                             (202, f"{article}\n{passage('right')}")])
    found = {r.doc_id: r for r in line_templates.drop_recurring_lines(docs).collect()}
    assert [found[1000 + i].dropped_lines for i, _ in pairs] == [0, 2] * 20
    assert found[201].text == found[202].text == article


def test_short_lines_recur_in_many_documents(spark):
    own = [f"tale {chr(97 + i % 5)}{chr(97 + i // 5)} is told here" for i in range(25)]
    docs = documents(spark, [(i + 1, f"{line}\nRead more\n}}" + "\nThe end" * (i < 12)) for i, line in enumerate(own)])
    found = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()}
    assert found == {i + 1: f"{line}\n" + "Read more\n" * (i == 0) + "}" + "\nThe end" * (i < 12) for i, line in enumerate(own)}


def test_benchmark_items_are_found_with_other_figures(spark):
    # Made-up questions.
    question = "A train leaves the old station with 40 people and after 3 stops there are 12 people left. How many left Carl alone?"
    other = question.replace("40", "75").replace("12", "9").replace("Carl", "Dora")
    mixed = question.replace("40 people", "75 people")
    items = spark.createDataFrame([(1, question), (2, None), (None, question), (3, "too short")], "item_id bigint, text string")
    clean = "The train of thought that leaves the old man has no end and nobody knows how many people share it today."
    docs = documents(spark, [(1, f"Some words first. {question} And some after."), (2, other), (3, mixed), (4, clean), *ODD])
    found = decontamination.find_contamination(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 1), (3, 1)}
    assert decontamination.drop_contaminated(docs, items).count() == docs.count() - 3


def test_benchmark_items_are_found_next_to_variants(spark):
    # Made-up questions; the first repeats its own template.
    fair = ("At the fair Tom has 3 apples and Ann has 5 apples and Bob has 7 apples. "
            "How many apples do they hold in all when the fair ends?")
    train = "A train leaves the old station with 40 people and after 3 stops there are 12 people left. How many left Carl alone?"

    def variant(*values):
        text = train
        for old, new in zip(("40", "3 stops", "12", "Carl"), values):
            text = text.replace(old, new)
        return text

    def tale(name, number, more=""):
        """Added words shift what follows, so no shift alone holds enough of the question."""
        return (f"on the way to the old mill {name} saw a lot{more} of sheep near {number} trees and then by the river{more} our "
                f"{name} met some more of them under {number} clouds while{more} at the end of that day {name} had no idea{more} "
                f"how many there had been in all")

    several = f"{variant('75', '8 stops', '9', 'Dora')} {variant('60', '5 stops', '31', 'Emil')}"
    items = spark.createDataFrame([(1, fair), (2, train), (3, tale("Carl", "4"))], "item_id bigint, text string")
    docs = documents(spark, [(1, fair), (2, f"{train} {variant('75', '8 stops', '9', 'Dora')}"), (3, several),
                             (4, f"{tale('Dora', '7', ' indeed')} {tale('Emil', '8', ' indeed')}"), *ODD])
    found = decontamination.find_contamination(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 2), (3, 2), (4, 3)}


@pytest.mark.parametrize("run", [
    lambda docs: quality_ratio.rate_quality(docs, docs.select("doc_id")),
    lambda docs: pseudonyms.replace_personal_values(docs, "key"),
    line_templates.drop_recurring_lines,
    lambda docs: decontamination.find_contamination(docs, docs.select(F.col("doc_id").alias("item_id"), "text")),
])
def test_empty_tables(spark, run):
    assert run(documents(spark, [])).count() == 0
