"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

A keyed Feistel network permutes each value within its own format, so a card number becomes another valid card number
and a date another date. Equal values get equal pseudonyms in all documents, and the key turns them back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.text import let

ROUNDS = 8
EMAIL = r"[A-Za-z0-9](?:[A-Za-z0-9._%+-]{0,62}[A-Za-z0-9])?@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}"
# With a country code: the usual groups of three and four digits, or else 8 to 15 digits in any groups.
PHONE = (r"\+(?:\d{1,3}[ .-]?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|1[ .-]?\d{3}[ .-]?\d{3}[ .-]?\d{4}"
         r"|\d(?:[ ./-]?\(?\d\)?){7,14})")
COUNTRY = r"^\+(?:\d{1,3}(?!\d)|[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
# Without one: an area code in brackets or groups of 3, 3 and 4 digits; or an area code that starts with 0, unless this is a card number.
NATIONAL = r"\(\d{2,5}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|\d{3}[.-]\d{3}[.-]\d{4}"
TRUNK = r"(?!\d{4}(?:[ -]\d{4}){3})0\d{1,4}[ /-](?:\d{5,8}|\d{3,4}[ -]\d{3,4})"
ADDRESS = r"(?:\d{1,3}\.){3}\d{1,3}"
DATE = r"(?:19|20)\d\d-[01]\d-[0-3]\d"
CARD = r"\d{4}(?:[ -]?\d{4}){3}|\d{13,19}"
VALUES = (rf"(?<![\w.%+-]){EMAIL}|(?<![\w+]){PHONE}(?!\d)|(?<![\w+.-])(?:{NATIONAL}|{TRUNK})(?!\w)"
          rf"|(?<![\w.]){ADDRESS}(?![\w]|\.\d)|(?<![\w-]){DATE}(?![\w-])|(?<![\w-])(?:{CARD})(?![\w-])")
# From 1901 to 2096 every 28 years have the same number of days, 21 * 487, and dates stay within theirs.
CYCLE_DAYS, CYCLE_PARTS = 10_227, (21, 487)


def _noise(key: str, step: Column, *parts: Column) -> Column:
    return F.xxhash64(F.lit(key), step, *parts)


def _rounds(reverse: bool) -> Column:
    return F.sequence(F.lit(ROUNDS), F.lit(1), F.lit(-1)) if reverse else F.sequence(F.lit(1), F.lit(ROUNDS))


def _pair(first: Column, second: Column, reverse: bool, mods: tuple[int, int], key: str) -> Column:
    """Permute the pair (first mod mods[0], second mod mods[1]); each round shifts one part by a hash of the other."""
    sign = -1 if reverse else 1

    def step(pair: Column, i: Column) -> Column:
        a = F.pmod(pair["a"] + sign * F.pmod(_noise(key, i, pair["b"]), F.lit(mods[0])), F.lit(mods[0]))
        b = F.pmod(pair["b"] + sign * F.pmod(_noise(key, i, pair["a"]), F.lit(mods[1])), F.lit(mods[1]))
        return F.when(i % 2 == 0, F.struct(a.alias("a"), pair["b"].alias("b"))).otherwise(
            F.struct(pair["a"].alias("a"), b.alias("b")))

    start = F.struct(first.cast("bigint").alias("a"), second.cast("bigint").alias("b"))
    return F.aggregate(_rounds(reverse), start, step)


def _characters(text: Column, reverse: bool, key: str) -> Column:
    """Permute digits among digits and letters among letters of the same case; all else stays in place."""
    sign = -1 if reverse else 1

    def shift(c: Column, noise: Column) -> Column:
        def within(first: str, size: int) -> Column:
            code = F.ascii(c) - F.ascii(F.lit(first)) + sign * F.pmod(noise, F.lit(size))
            return F.char(F.pmod(code, F.lit(size)) + F.ascii(F.lit(first)))

        return (F.when(c.between("0", "9"), within("0", 10)).when(c.between("a", "z"), within("a", 26))
                .when(c.between("A", "Z"), within("A", 26)).otherwise(c))

    def step(halves: Column, i: Column) -> Column:
        odd = i % 2 == 1
        fixed, moved = F.when(odd, halves["b"]).otherwise(halves["a"]), F.when(odd, halves["a"]).otherwise(halves["b"])
        new = F.array_join(F.transform(F.split(moved, ""), lambda c, n: shift(c, _noise(key, i, n, fixed))), "")
        return F.struct(F.when(odd, new).otherwise(halves["a"]).alias("a"), F.when(odd, halves["b"]).otherwise(new).alias("b"))

    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substring(text, F.lit(1), half).alias("a"), F.substring(text, half + 1, F.length(text)).alias("b"))
    return F.aggregate(_rounds(reverse), start, step, lambda h: F.concat(h["a"], h["b"]))


def _luhn(digits: Column) -> Column:
    """Weighted digit sum of a card number; valid ones are multiples of ten."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 1, d.cast("int") * 2 - F.when(
        d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d)


def _card(value: Column, reverse: bool, key: str) -> Column:
    def renew(digits: Column) -> Column:
        payload = _characters(F.substring(digits, F.lit(1), F.length(digits) - 1), reverse, key)
        new = let(payload, lambda p: F.concat(p, F.pmod(-_luhn(F.concat(p, F.lit("0"))), F.lit(10)).cast("string")))
        # Put the digits back between the separators of the original.
        parts = F.split(value, "(?<=[ -])|(?=[ -])")
        grouped = F.regexp_replace(new, r"(\d{4})(?=\d)", F.concat(F.lit("$1"), F.coalesce(F.get(parts, F.lit(1)), F.lit(""))))
        return F.when(_luhn(digits) % 10 == 0, F.when(F.size(parts) > 1, grouped).otherwise(new)).otherwise(value)

    return let(F.regexp_replace(value, "[ -]", ""), renew)


def _date(value: Column, reverse: bool, key: str) -> Column:
    def renew(day: Column) -> Column:
        since = F.datediff(day, F.lit("1901-01-01").cast("date"))
        place, cycle = F.pmod(since, F.lit(CYCLE_DAYS)), F.floor(since / CYCLE_DAYS).cast("int")
        moved = _pair(F.floor(place / CYCLE_PARTS[1]), place % CYCLE_PARTS[1], reverse, CYCLE_PARTS, key)
        days = let(moved, lambda m: (m["a"] * CYCLE_PARTS[1] + m["b"]).cast("int")) + cycle * CYCLE_DAYS
        inside = day.between(F.lit("1901-01-01").cast("date"), F.lit("2096-12-31").cast("date"))
        return F.when(inside, F.date_add(F.lit("1901-01-01").cast("date"), days).cast("string")).otherwise(value)

    return let(F.try_to_date(value, "yyyy-MM-dd"), renew)


def _address(value: Column, reverse: bool, key: str) -> Column:
    def renew(p: Column) -> Column:
        moved = _pair(p[0] * 256 + p[1], p[2] * 256 + p[3], reverse, (65_536, 65_536), key)
        new = let(moved, lambda m: F.concat_ws(".", F.floor(m["a"] / 256), m["a"] % 256, F.floor(m["b"] / 256), m["b"] % 256))
        return F.when(F.array_max(p) < 256, new).otherwise(value)

    return let(F.transform(F.split(value, r"\."), lambda part: part.cast("int")), renew)


def _pseudonym(value: Column, reverse: bool, key: str) -> Column:
    return (F.when(value.contains("@"), F.concat(_characters(F.substring_index(value, "@", 1), reverse, key), F.lit("@"),
                                                 F.substring_index(value, "@", -1)))
            .when(value.startswith("+"), F.concat(F.regexp_extract(value, COUNTRY, 0), _characters(
                F.regexp_replace(value, COUNTRY, ""), reverse, key)))
            .when(value.rlike(f"^(?:{NATIONAL})$"), _characters(value, reverse, key))
            .when(value.rlike(f"^{TRUNK}$"), F.concat(F.lit("0"), _characters(F.substring(value, F.lit(2), F.length(value)), reverse, key)))
            .when(value.rlike(f"^{ADDRESS}$"), _address(value, reverse, key))
            .when(value.rlike(f"^{DATE}$"), _date(value, reverse, key))
            .otherwise(_card(value, reverse, key)))


def replace_personal_values(docs: DataFrame, key: str, text_col: str = "text", reverse: bool = False) -> DataFrame:
    """``docs`` with a pseudonym for every personal value in its texts, plus n_replaced.

    Covered are e-mail addresses (the part before the @), phone numbers (after the country code; without one, those in
    brackets, in groups of 3, 3 and 4 digits, or with a leading 0), IPv4 addresses, ISO dates from 1901 to 2096, and card numbers of 13 to 19 digits with a valid check digit. Values that
    fail validation are not personal and stay. ``reverse`` restores the original texts with the same ``key``.

    NULL texts stay NULL, and texts without such values stay as they are; both count 0. Other columns pass through;
    one named n_replaced is replaced.
    """
    docs = docs.drop("n_replaced")

    def rewrite(parts: Column) -> Column:
        new = F.transform(parts["values"], lambda v: _pseudonym(v, reverse, key))
        changed = F.size(F.filter(F.zip_with(parts["values"], new, lambda a, b: a != b), lambda x: x))
        gaps = F.zip_with(new, F.slice(parts["between"], F.lit(2), F.size(parts["values"])), lambda v, gap: F.concat(v, gap))
        return F.struct(F.concat(F.get(parts["between"], F.lit(0)), F.array_join(gaps, "")).alias("text"), changed.alias("n"))

    text = F.col(text_col)
    parts = F.struct(F.regexp_extract_all(text, F.lit(VALUES), F.lit(0)).alias("values"), F.split(text, VALUES, -1).alias("between"))
    # Every covered value has a digit next to a digit, dot or bracket, or an @.
    done = docs.withColumn("_new", F.when(text.rlike(r"@|\d\d|\d\.\d"), let(parts, rewrite)))
    return done.select(*[F.coalesce("_new.text", text).alias(c) if c == text_col else docs[c] for c in docs.columns],
                       F.coalesce("_new.n", F.lit(0)).alias("n_replaced"))
