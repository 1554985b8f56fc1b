"""Replacing personal data by pseudonyms of the same form.

Phone, card, social security and network numbers and calendar dates are found
by their form and validated; each is then exchanged for another valid one by a
keyed permutation, so equal values get equal pseudonyms in all documents and
different values different ones.  The permutation is a Feistel network: the
value is split in two halves, and each round shifts one half by a keyed digest
of the other.  Since a shift can be undone, no two values meet, whatever the
halves' ranges are; that lets it run on decimal digits and on days as well.

Mail addresses and access tokens are no numbers; they get a keyed digest in
the same form.

Everything is built from DataFrame functions: the text is split at the found
values, and these are replaced inside the array of its parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.text import unused_name

# What is looked for, in this order.  Looking around a number keeps parts of longer ones out.
_IN_MAIL = r"[^\x00-\x20@,;:<>()\"'|=]"
MAIL = rf"(?<!{_IN_MAIL}){_IN_MAIL}++@[\p{{L}}\p{{N}}-]+(?:\.[\p{{L}}\p{{N}}-]+)+"
TOKEN = r"(?<![0-9A-Za-z])[0-9a-fA-F]{32,}(?![0-9A-Za-z])"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
DATE = r"(?<![\d.-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}[./]\d{1,2}[./]\d{4})(?!\.?\d)"
CARD = r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
PHONE = r"(?<!\d)(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]?\d{4}(?!\d)"
ABROAD = r"(?<!\d)\+\d(?:[ .()/-]{0,3}\d){7,14}(?!\d)"
# Ten digits in a row (a first 1 makes it a time stamp, no number), then the usual groups of French, Spanish and German numbers.
INLAND = (
    r"(?<!\d)(?<!\d[.,])(?:[02-9]\d{9}(?![.,]?\d)|(?:0[1-9](?:[ .-]\d{2}){4}"
    r"|[6-9]\d{2}(?:[ -]\d{3}){2}|[6-9]\d{2}(?:[ .-]\d{2}){3}|[89]\d[ .-]\d{3}(?:[ .-]\d{2}){2}"
    r"|(?:\(0[1-9]\d{1,3}\)|0[1-9]\d{1,3})(?: ?[/-] ?)?(?:[ -]?\d){6,9})(?!\d))"
)
COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
# Numbers are tried only where one can begin, which is ten times as fast.
ANY = rf"{MAIL}|{TOKEN}|(?=[0-9+(])(?:{'|'.join((ADDRESS, DATE, CARD, SOCIAL, PHONE, ABROAD, INLAND))})"

ROUNDS = 8
# Dates from 1901 to 2096 have no exception among their leap years: 71,589 = 147 * 487 days.
FIRST_DAY, DAYS, DAY_HALVES = "1901-01-01", 71_589, (147, 487)


def _bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _digest(key: str, *values: Column) -> Column:
    """A keyed 60-bit number."""
    joined = F.concat_ws("|", F.lit(key), *(v.cast("string") for v in values))
    return F.conv(F.substring(F.sha2(joined.cast("binary"), 256), 1, 15), 16, 10).cast("long")


def permute(value: Column, low: Column, high: Column, key: str) -> Column:
    """Map 0 .. low * high - 1 onto itself; ``low`` and ``high`` are the sizes of the halves."""
    start = _bind(
        F.struct(value.cast("long").alias("v"), (value % high).cast("long").alias("b")),
        lambda x: F.struct(((x["v"] - x["b"]) / high).cast("long").alias("a"), x["b"].alias("b")),
    )

    def turn(state: Column, number: Column) -> Column:
        a, b = state["a"], state["b"]
        return F.struct(
            F.when(number % 2 == 0, F.pmod(a + _digest(key, number, b) % low, low)).otherwise(a).cast("long").alias("a"),
            F.when(number % 2 == 1, F.pmod(b + _digest(key, number, a) % high, high)).otherwise(b).cast("long").alias("b"),
        )

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: s["a"] * high + s["b"])


def _date(day: Column) -> Column:
    return F.date_add(F.lit(FIRST_DAY).cast("date"), day.cast("int"))


def _power(digits: Column) -> Column:
    return F.pow(F.lit(10.0), digits).cast("long")


def _permute_digits(digits: Column, key: str) -> Column:
    """Another string of as many digits (at most 18)."""
    n = F.length(digits)
    half = F.floor(n / 2)
    return F.lpad(permute(digits.cast("long"), _power(half), _power(n - half), key).cast("string"), n, "0")


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Sum of the digits, every second one doubled, counted from the end; ``doubled``: whether the last one is."""
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, place: Column) -> Column:
        d = F.substr(digits, F.length(digits) - place + 1, F.lit(1)).cast("int") * F.when((place + doubled) % 2 == 0, 2).otherwise(1)
        return total + F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(places, F.lit(0), add)


def _refill(form: Column, digits: Column) -> Column:
    """``form`` with its digits exchanged for the given ones, in order."""
    return _bind(digits, lambda computed: _put_digits(form, computed))


def _put_digits(form: Column, digits: Column) -> Column:
    def put(state: Column, char: Column) -> Column:
        is_digit = char.between("0", "9")
        return F.struct(
            F.concat(state["text"], F.when(is_digit, F.substr(digits, state["used"] + 1, F.lit(1))).otherwise(char)).alias("text"),
            (state["used"] + is_digit.cast("int")).alias("used"),
        )

    return F.aggregate(F.split(form, ""), F.struct(F.lit("").alias("text"), F.lit(0).alias("used")), put, lambda s: s["text"])


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one found value; a value that does not validate stays as it is."""
    return _bind(F.regexp_replace(found, r"\D", ""), lambda digits: _pseudonym(found, digits, key))


def _pseudonym(found: Column, digits: Column, key: str) -> Column:
    def hexes(number: Column) -> Column:
        """128 characters; the first ones depend on the value alone, later ones on their number too."""
        more = F.when(number > 0, number.cast("string")).otherwise("")
        return F.sha2(F.concat(F.lit(key), F.lower(found), more).cast("binary"), 512)

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.length(found) - 1) / 128).cast("int")), hexes)

    octets = F.transform(F.split(found, r"\."), lambda x: x.cast("long"))
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda total, x: total * 256 + x)
    dotted = _bind(
        permute(number, F.lit(1 << 16), F.lit(1 << 16), key + "address"),
        lambda x: F.concat_ws(".", *(F.shiftright(x, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0))),
    )
    address = F.when(F.forall(octets, lambda x: x < 256), dotted)

    iso = found.rlike(r"^\d{4}-")
    parts = F.split(found, r"[./]")

    def day_of(written: Column) -> Column:
        return F.datediff(F.to_date(F.try_to_timestamp(written, F.lit("yyyy-MM-dd"))), F.lit(FIRST_DAY).cast("date"))

    def ordered(month: int, day: int) -> Column:
        return day_of(F.concat_ws("-", parts[2], F.lpad(parts[month], 2, "0"), F.lpad(parts[day], 2, "0")))

    day = F.when(iso, day_of(found)).otherwise(ordered(1, 0))
    sign = F.regexp_extract(found, r"[./]", 0)

    def shown(on: Column) -> Column:
        local = F.concat(F.date_format(on, "dd"), sign, F.date_format(on, "MM"), sign, F.date_format(on, "yyyy"))
        return F.when(iso, F.date_format(on, "yyyy-MM-dd")).otherwise(local)

    moved = permute(day, F.lit(DAY_HALVES[0]), F.lit(DAY_HALVES[1]), key + "date")
    date = F.when(day.between(0, DAYS - 1), _bind(_date(moved), shown))

    # Month first, where day first is no date.  The pseudonym is no date day first either, so it
    # is none of another date: the permutation goes on until it meets a day after the 12th.
    def onward(at: Column, _: Column) -> Column:
        return F.when(F.dayofmonth(_date(at)) > 12, at).otherwise(permute(at, F.lit(DAY_HALVES[0]), F.lit(DAY_HALVES[1]), key + "date"))

    def month_first(at: Column) -> Column:
        return F.concat(F.date_format(_date(at), "MM"), sign, F.date_format(_date(at), "dd"), sign, F.date_format(_date(at), "yyyy"))

    def moved_on(start: Column) -> Column:
        first = permute(start, F.lit(DAY_HALVES[0]), F.lit(DAY_HALVES[1]), key + "date")
        return F.when(start.between(0, DAYS - 1), _bind(F.aggregate(F.sequence(F.lit(1), F.lit(60)), first, onward), month_first))

    date = F.when(iso | day.isNotNull(), date).otherwise(_bind(ordered(0, 1), moved_on))

    def checked(payload: Column) -> Column:
        return _refill(found, F.concat(payload, F.pmod(-_luhn_sum(payload, 1), F.lit(10)).cast("string")))

    payload = _permute_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key + "card")
    card = F.when(_luhn_sum(digits, 0) % 10 == 0, _bind(payload, checked))

    def like(form: str) -> Column:
        return found.rlike(f"^(?:{form})$")

    # The country code of a phone number stays, and so does the 0 before an area code.
    start = (
        F.when(like(PHONE), F.substr(digits, F.lit(1), F.length(digits) - 10))
        .when(found.startswith("+"), F.regexp_extract(digits, COUNTRY, 0))
        .otherwise(F.regexp_extract(digits, "^0?", 0))
    )
    phone = _bind(
        start, lambda kept: _refill(found, F.concat(kept, _permute_digits(F.substr(digits, F.length(kept) + 1, F.length(digits)), key + "phone")))
    )

    return F.coalesce(
        F.when(found.contains("@"), F.concat(F.lit("u"), F.substring(hexes(F.lit(0)), 1, 12), F.lit("@mail.example")))
        .when(like(TOKEN) & found.rlike("[a-fA-F]"), F.substr(F.array_join(blocks, ""), F.lit(1), F.length(found)))
        .when(like(ADDRESS), address)
        .when(like(DATE), date)
        .when(like(CARD), card)
        .when(like(SOCIAL), _refill(found, _permute_digits(digits, key + "social")))
        .when(like(f"{PHONE}|{ABROAD}|{INLAND}"), phone),
        found,
    )


def pseudonymise(docs: DataFrame, key: str, text: str = "text", replaced: str = "n_replaced") -> DataFrame:
    """Replace personal data in every whole text; all rows and other columns stay as they are.

    Adds ``replaced`` (int), the number of values exchanged; an existing column of
    that name is overwritten.  ``key`` is the secret that the pseudonyms depend
    on: the same key links documents across runs.  Replaced are mail addresses,
    hexadecimal access tokens of 32 characters and more, IPv4 addresses, dates from
    1901 to 2096, card numbers with a right check digit, social security
    numbers and phone numbers: of ten digits with an optional country code, of 8 to
    15 digits after a +, and in the usual groups of French, Spanish and German ones.
    Dates with slashes or dots are read day first, or month first where that is no date.
    Numbers of such a form that do not validate stay.  A null text stays null,
    with 0 replaced.
    """
    value = F.col(f"`{text}`")
    # Only texts with a digit or an @ can hold any of the forms.
    worth = F.coalesce(value.rlike(r"[0-9@]"), F.lit(False))
    found = F.when(worth, F.regexp_extract_all(value, F.lit(ANY), F.lit(0)))
    matches, names = unused_name(docs, "found"), unused_name(docs, "swapped")
    swapped = docs.withColumn(matches, found).withColumn(names, F.transform(matches, lambda m: pseudonym(m, key)))
    between = F.split(value, ANY, -1)
    joined = F.array_join(F.zip_with(between, names, lambda part, name: F.concat(part, F.coalesce(name, F.lit("")))), "")
    changed = F.zip_with(matches, names, lambda a, b: (a != b).cast("int"))
    return (
        swapped.withColumn(replaced, F.coalesce(F.aggregate(changed, F.lit(0), lambda n, x: n + x), F.lit(0)))
        .withColumn(text, F.when(F.size(matches) > 0, joined).otherwise(value))
        .drop(matches, names)
    )
