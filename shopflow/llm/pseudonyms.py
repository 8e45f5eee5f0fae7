"""Replace personal numbers, dates and addresses by keyed pseudonyms of the same format.

Each value found is checked (Luhn digit, IBAN check digits, octets, calendar) and then permuted
within its format by a Feistel network: the value is split in two halves and each half is shifted, in
turn, by a keyed hash of the other.  This is one to one, so equal values get equal pseudonyms in all
documents and different values different ones, and a pseudonym passes the same checks as the value.
Whoever holds the key can undo it; nobody else can.

Everything is a column expression of built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
DIGITS = "0123456789"
LETTERS_AND_DIGITS = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
# What to look for: e-mail address, IBAN, ISO date, day.month.year or month/day/year, IPv4 address, payment card, telephone number.
PATTERNS = {
    "email": r"(?<![\w.%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "iban": r"(?<!\w)[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?!\w)",
    "iso_date": r"(?<![\w-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![\w-])",
    "date": r"(?<![\w./])[0-9]{2}[./][0-9]{2}[./][0-9]{4}(?![\w/])",
    "ip": r"(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\w|\.[0-9])",
    "card": r"(?<![\w+])[0-9](?:[ -]?[0-9]){12,18}(?!\w)",
    "phone": r"(?<!\w)(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?!\w)",
}
# A long text is cut where no value can go on: after a line break, tab or mark between values, or after a small
# letter and a space.
SEGMENT = r"(?s).{1000,}?(?:[\n\t,;|]|[a-z] )|.+"
# How the digits of cards are usually grouped.
CARD_GROUPS = ("[0-9]{13,19}", "[0-9]{4}(?:[ -][0-9]{4}){3}", "[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}")
# The days of 400 years, after which the calendar repeats; their number is 189 times 773.
FIRST_DAY, DAYS = "1800-01-01", (189, 773)
# Those of them after the 12th of a month are 9 times 9833.
LATE_DAYS = (9, 9833)


def _hash(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)


def _byte(digest: Column, at: Column) -> Column:
    return F.conv(F.substring(digest, at * 2 + 1, F.lit(2)), 16, 10).cast("int")


def _shift(part: Column, digest: Column, symbols: str) -> Column:
    """Move every symbol of ``part`` along the alphabet by one byte of ``digest``."""
    moved = F.transform(F.split(part, ""), lambda c, i: F.when(c == "", c).otherwise(
        F.substring(F.lit(symbols), (F.instr(F.lit(symbols), c) - 1 + _byte(digest, i)) % len(symbols) + 1, F.lit(1))))
    return F.array_join(moved, "")


def permute_symbols(value: Column, symbols: str, key: str) -> Column:
    """A keyed permutation of all strings of the same length (64 at most) over ``symbols``."""
    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), half).alias("a"), F.substring(value, half + 1, F.length(value)).alias("b"))

    def step(halves: Column, i: Column) -> Column:
        a, b = halves["a"], halves["b"]
        return F.when(i % 2 == 0, F.struct(_shift(a, _hash(key, i, F.length(a), b), symbols).alias("a"), b.alias("b"))).otherwise(
            F.struct(a.alias("a"), _shift(b, _hash(key, i, F.length(b), a), symbols).alias("b")))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, lambda s: F.concat(s["a"], s["b"]))


def permute_number(value: Column, sizes: tuple[int, int], key: str) -> Column:
    """A keyed permutation of the whole numbers below the product of the two ``sizes``."""
    first, second = sizes
    start = F.struct(F.floor(value / second).cast("long").alias("a"), (value % second).cast("long").alias("b"))

    def amount(i: Column, other: Column) -> Column:
        return F.conv(F.substring(_hash(key, i, other), 1, 12), 16, 10).cast("long")

    def step(halves: Column, i: Column) -> Column:
        a, b = halves["a"], halves["b"]
        return F.when(i % 2 == 0, F.struct(((a + amount(i, b)) % first).alias("a"), b.alias("b"))).otherwise(
            F.struct(a.alias("a"), ((b + amount(i, a)) % second).alias("b")))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, lambda s: s["a"] * second + s["b"])


def _refill(value: Column, symbols: Column, kind: str) -> Column:
    """``value`` with its characters of ``kind`` (a regex class) replaced, in order, by ``symbols``."""
    gaps = F.split(value, kind, -1)
    return F.array_join(F.zip_with(gaps, F.split(symbols, ""), lambda gap, s: F.concat(gap, F.coalesce(s, F.lit("")))), "")


def luhn_sum(digits: Column) -> Column:
    """The sum whose last digit is zero for a valid payment card number."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(d == "", 0).otherwise(
        F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2 / 10).cast("int") + d.cast("int") * 2 % 10)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d)


def iban_remainder(account: Column, country: Column, check: Column) -> Column:
    """Remainder of an IBAN's number by 97; 1 for a valid one."""
    return F.aggregate(F.split(F.concat(account, country, check), ""), F.lit(0), lambda total, c: F.when(c == "", total).when(
        c.rlike("[0-9]"), (total * 10 + F.coalesce(c.try_cast("int"), F.lit(0))) % 97).otherwise((total * 100 + F.ascii(c) - 55) % 97))


def _is_card(value: Column) -> Column:
    return (value != "") & (luhn_sum(F.regexp_replace(value, "[^0-9]", "")) % 10 == 0)


def _is_iban(value: Column) -> Column:
    plain = F.replace(value, F.lit(" "), F.lit(""))
    return (F.length(plain) >= 15) & (iban_remainder(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 2), F.substring(plain, 3, 2)) == 1)


def value_pattern(text: Column) -> Column:
    """The pattern that finds the values of one text.

    Digits around a card number or an IBAN can look like a part of it.  So every place where one may
    begin is tried with all ends that it may have, and the pattern lists those that pass their check.
    A card in unusual groups counts only if no other digits stand next to it.
    """
    def starts(kind: str) -> Column:
        return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?=({PATTERNS[kind]}))"), 1))

    def listed(values: Column, before: str, after: str) -> Column:
        return F.transform(F.sort_array(F.array_distinct(F.array_compact(values)), asc=False), lambda v: F.concat(F.lit(before), v, F.lit(after)))

    def longest_iban(run: Column) -> Column:
        groups = F.split(run, " ")
        ends = F.transform(F.sequence(F.size(groups), F.lit(1), F.lit(-1)), lambda n: F.array_join(F.slice(groups, 1, n), " "))
        return F.get(F.filter(ends, _is_iban), F.lit(0))

    def usual_card(run: Column) -> Column:
        return F.get(F.filter(F.array(*[F.regexp_extract(run, rf"^{groups}(?!\w)", 0) for groups in CARD_GROUPS]), _is_card), F.lit(0))

    runs = starts("card")
    cards = F.array_compact(F.transform(runs, usual_card))
    others = F.filter(runs, lambda run: _is_card(run) & ~F.exists(cards, lambda card: F.contains(run, card)))
    return F.array_join(F.concat(
        F.array(*[F.lit(PATTERNS[kind]) for kind in ("email", "iso_date", "date", "ip")]),
        listed(F.transform(starts("iban"), longest_iban), r"(?<!\w)", r"(?!\w)"), listed(cards, r"(?<![\w+])", r"(?!\w)"),
        F.array(F.lit(PATTERNS["phone"])), listed(others, r"(?<![\w+])(?<![0-9][ -])", r"(?!\w|[ -][0-9])")), "|")


def _pseudonym_date(value: Column, layout: str, key: str) -> Column:
    day = F.try_to_date(value, layout)
    number = F.date_diff(day, F.lit(FIRST_DAY).cast("date"))
    moved = F.date_add(F.lit(FIRST_DAY).cast("date"), permute_number(number, DAYS, key + "|date").cast("int"))
    return F.when((number >= 0) & (number < DAYS[0] * DAYS[1]), F.date_format(moved, layout))


def _pseudonym_month_first(value: Column, key: str) -> Column:
    """Pseudonym of a month/day/year date after the 12th, which is again after the 12th: so it cannot
    be read, or met by the pseudonym of another date, as day/month/year."""
    first = F.lit(FIRST_DAY).cast("date")

    def months(day: Column) -> Column:
        return (F.year(day) - F.year(first)) * 12 + F.month(day) - 1

    day = F.try_to_date(value, "MM/dd/yyyy")
    number = F.date_diff(day, first)
    moved = permute_number(number - 12 * (months(day) + 1), LATE_DAYS, key + "|month first")
    # The month is known to within one from the average number of such days in a month.
    guess = F.floor(moved * 4800 / (LATE_DAYS[0] * LATE_DAYS[1])).cast("int")
    near = F.transform(F.sequence(guess - 1, guess + 1), lambda m: F.struct(
        m.alias("month"), F.date_add(first, (moved + 12 * (m + 1)).cast("int")).alias("day")))
    fitting = F.filter(near, lambda d: (months(d["day"]) == d["month"]) & (F.dayofmonth(d["day"]) > 12))
    return F.when((number >= 0) & (number < DAYS[0] * DAYS[1]), F.date_format(F.get(fitting, F.lit(0))["day"], "MM/dd/yyyy"))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; null if it fails the check of its kind."""
    def is_kind(name: str) -> Column:
        return value.rlike(f"^(?:{PATTERNS[name]})$")

    digits = F.regexp_replace(value, "[^0-9]", "")
    name = F.substring_index(value, "@", 1)
    local = permute_symbols(F.regexp_replace(name, "[^0-9A-Za-z]", ""), LETTERS_AND_DIGITS, key + "|email")
    email = F.concat(_refill(name, local, "[0-9A-Za-z]"), F.lit("@"), F.substring_index(value, "@", -1))

    country, account = F.substring(value, 1, 2), F.substring(value, F.lit(5), F.length(value))
    moved = _refill(account, permute_symbols(F.regexp_replace(account, "[^0-9]", ""), DIGITS, key + "|iban"), "[0-9]")
    check = F.lpad((98 - iban_remainder(F.replace(moved, F.lit(" "), F.lit("")), country, F.lit("00"))).cast("string"), 2, "0")
    iban = F.when(_is_iban(value), F.concat(country, check, moved))

    octets = F.transform(F.split(value, r"\."), lambda o: o.try_cast("long"))
    address = F.aggregate(octets, F.lit(0).cast("long"), lambda total, o: total * 256 + o)
    new_address = permute_number(address, (65536, 65536), key + "|ip")
    ip = F.when(F.forall(octets, lambda o: o < 256), F.concat_ws(".", *[
        F.shiftright(new_address, bits).bitwiseAND(F.lit(255)).cast("string") for bits in (24, 16, 8, 0)]))

    payload = permute_symbols(F.substring(digits, F.lit(1), F.length(digits) - 1), DIGITS, key + "|card")
    luhn = (10 - luhn_sum(F.concat(payload, F.lit("0"))) % 10) % 10
    card = F.when(_is_card(value), _refill(value, F.concat(payload, luhn.cast("string")), "[0-9]"))

    country_code = F.substring(digits, F.lit(1), F.length(digits) - 10)
    phone = _refill(value, F.concat(country_code, permute_symbols(F.substring(digits, -10, 10), DIGITS, key + "|phone")), "[0-9]")

    return (F.when(is_kind("email"), email).when(is_kind("iban"), iban)
            .when(is_kind("iso_date"), _pseudonym_date(value, "yyyy-MM-dd", key))
            .when(value.rlike(r"^..\..*") & is_kind("date"), _pseudonym_date(value, "dd.MM.yyyy", key))
            .when(is_kind("date"), F.coalesce(_pseudonym_date(value, "dd/MM/yyyy", key), _pseudonym_month_first(value, key)))
            .when(is_kind("ip"), ip).when(is_kind("card"), card).when(is_kind("phone"), phone))


def pseudonymize(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, n_replaced) of every row, with all valid values in the text replaced.

    Values that fail their check stay as they are, and so do dates outside the years 1800 to 2199.  A null
    text stays null with nothing replaced; other columns are not looked at, and an empty table gives no
    rows.  Long texts are searched in segments, so that the time grows with their length and no faster.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.withColumn("parts", F.transform(F.regexp_extract_all("text", F.lit(SEGMENT), 0), lambda part: F.struct(
        part.alias("text"), F.when(part.rlike("[0-9@]"), value_pattern(part)).alias("pattern"))))
    rows = rows.withColumn("parts", F.transform("parts", lambda p: F.struct(
        p["text"].alias("text"), p["pattern"].alias("pattern"), F.regexp_extract_all(p["text"], p["pattern"], 0).alias("found"))))
    rows = rows.withColumn("parts", F.transform("parts", lambda p: F.struct(
        p["text"].alias("text"), p["pattern"].alias("pattern"), p["found"].alias("found"),
        F.transform(p["found"], lambda value: pseudonym(value, key)).alias("new"))))

    def changed(part: Column) -> Column:
        gaps = F.split(part["text"], part["pattern"], -1)
        values = F.zip_with(part["found"], part["new"], lambda old, new: F.coalesce(new, old))
        joined = F.array_join(F.zip_with(gaps, values, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit("")))), "")
        return F.when(F.size(part["found"]) > 0, joined).otherwise(part["text"])

    replaced = F.aggregate(F.coalesce("parts", F.array().cast(rows.schema["parts"].dataType)), F.lit(0),
                           lambda n, part: n + F.coalesce(F.size(F.array_compact(part["new"])), F.lit(0)))
    return rows.select(F.col("id").alias(id_col), F.array_join(F.transform("parts", changed), "").alias("text"), replaced.alias("n_replaced"))
