"""Replace personal data in texts by pseudonyms of the same format.

Card numbers, IBANs, phone numbers, social security numbers, IPv4 addresses and
dates are permuted within their format by a keyed Feistel network, so the same
value gets the same pseudonym in every document, different values stay
different, and what was valid stays valid. Card numbers must pass the Luhn
check, IBANs the one modulo 97, and dates must exist, otherwise they are
ordinary text and stay. Phone numbers have a country code, a bracketed area
code, or the separated national form of North America or of countries that dial
a leading zero. Addresses and secrets whose length is open get a keyed digest in
the same alphabet.

All work is done by SQL expressions on each row; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 10

IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
AMERICAN = r"(?<![0-9][.-])(?:1[ .-])?[2-9][0-9]{2}(?<gap>[ .-])[2-9][0-9]{2}\k<gap>[0-9]{4}(?![0-9]|[.-][0-9])"
# Pairs of digits are a number only if there are five of them: more are a list.
LEADING_ZERO = (r"(?<!(?<![0-9])[0-9]{2}[ .-])0[1-9](?<pair>[ .-])[0-9]{2}(?:\k<pair>[0-9]{2}){3}(?![0-9]|\k<pair>[0-9]{2}(?![0-9]))"
                r"|(?<![0-9][.-])0[1-9][0-9]{1,3}[ /-][0-9]{3,4}[ -]?[0-9]{3,4}(?![0-9]|[ .-][0-9]{3})")

# All begin where a word does, so a text is mostly skipped; none gives characters
# back over more than a few places, so any text is read in linear time.
PATTERNS = {
    "email": r"(?<![._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:[.][A-Za-z0-9-]++)+",
    "secret": r"(?=[A-Fa-f]*+[0-9])(?=[0-9]*+[A-Fa-f])[0-9A-Fa-f]{32,}+(?![A-Za-z0-9])",
    "date": r"(?<![./-])(?:(?:19|20)[0-9]{2}-[01]?[0-9]-[0-3]?[0-9]|[0-3]?[0-9](?<mark>[./-])[0-3]?[0-9]\k<mark>(?:19|20)[0-9]{2})"
            r"(?![0-9]|[./-][0-9])",
    "address": r"(?<![.])(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])[.]){3}(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(?![0-9]|[.][0-9])",
    "social": r"(?<![-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
    "phone": r"(?:[+][0-9]{1,3}[ .-]?)?[(][0-9]{2,4}[)][ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])"
             r"|[+][0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,5}(?![0-9])",
    "national": AMERICAN + "|" + LEADING_ZERO,
    "card": r"[0-9]{13,19}(?![0-9])|[0-9]{4}[ -](?:[0-9]{4}[ -][0-9]{4}[ -][0-9]{1,7}|[0-9]{6}[ -][0-9]{5})(?![0-9])",
    "iban": "(?=[A-Z]{2}[0-9]{2})(?:" + "|".join(
        f"(?:{lands})[0-9]{{2}}(?: ?[0-9A-Z]){{{n - 4}}}" for n, lands in IBAN_LENGTHS.items()) + ")(?![0-9A-Za-z])",
}
ANY_PATTERN = "(?<![0-9A-Za-z])(?:" + "|".join(
    ["(?=[0-9+(])(?:" + "|".join(PATTERNS[k] for k in ("date", "address", "social", "phone", "national", "card")) + ")",
     PATTERNS["email"], PATTERNS["secret"], PATTERNS["iban"]]) + ")"

# 1900-01-01 to 2099-12-31 are 73049 = 17 x 4297 days.
FIRST_DAY, DAY_PARTS = "1900-01-01", (17, 4297)
# A permutation applied until its result fits stays one among the values that
# fit. Three of five days fit, so more steps are needed for one key in 10^20.
MOST_STEPS = 64


def _permuted(left: Column, right: Column, sizes: tuple[Column, Column], key: Column, tweak: str) -> Column:
    """A keyed permutation of the pairs (left, right) with left < sizes[0] and
    right < sizes[1]: each round adds to one half a digest of the other."""
    state = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))

    def turn(s: Column, i: Column) -> Column:
        other = F.when(i % 2 == 0, s["r"]).otherwise(s["l"])
        digest = F.conv(F.substring(F.sha2(F.concat_ws("|", key, F.lit(tweak), i, other), 256), 1, 15), 16, 10).cast("long")
        return F.struct(F.when(i % 2 == 0, (s["l"] + digest) % sizes[0]).otherwise(s["l"]).alias("l"),
                        F.when(i % 2 == 1, (s["r"] + digest) % sizes[1]).otherwise(s["r"]).alias("r"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), state, turn)


def _digits_permuted(digits: Column, key: Column, tweak: str) -> Column:
    """Permute a string of 2 to 36 digits among those of its length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    sizes = tuple(F.pow(F.lit(10.0), n).cast("long") for n in (half, rest))
    left, right = F.substr(digits, F.lit(1), half), F.substr(digits, half + 1, rest)
    tweaked = F.concat_ws("|", key, F.length(digits))
    return F.transform(F.array(_permuted(left, right, sizes, tweaked, tweak)), lambda s: F.concat(
        F.lpad(s["l"].cast("string"), half, "0"), F.lpad(s["r"].cast("string"), rest, "0")))[0]


def _filled(template: Column, digits: Column) -> Column:
    """Put ``digits`` in place of the template's, keeping what stands between."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("at"))

    def put(s: Column, c: Column) -> Column:
        digit = c.rlike("[0-9]")
        return F.struct(F.concat(s["text"], F.when(digit, F.substr(digits, s["at"], F.lit(1))).otherwise(c)).alias("text"),
                        (s["at"] + digit.cast("int")).alias("at"))

    return F.aggregate(F.split(template, ""), start, put, lambda s: s["text"])


def luhn_sum(digits: Column) -> Column:
    """The Luhn sum of a digit string, doubling every second digit from the right."""
    places = F.split(F.reverse(digits), "")
    return F.aggregate(F.transform(places, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        (d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int"))), F.lit(0), lambda a, b: a + b)


def _card(value: Column, key: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    body = _digits_permuted(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")

    def with_check(b: Column) -> Column:
        return F.concat(b, ((10 - luhn_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string"))

    whole = F.transform(F.array(body), with_check)[0]
    return F.when(luhn_sum(digits) % 10 == 0, _filled(value, whole)).otherwise(value)


def _number(value: Column, key: Column) -> Column:
    """All digits but the first, which may belong to a country code."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    first = F.substr(digits, F.lit(1), F.lit(1))
    rest = _digits_permuted(F.substr(digits, F.lit(2), F.length(digits) - 1), F.concat_ws("|", key, first), "phone")
    return _filled(value, F.concat(first, rest))


def _social(value: Column, key: Column) -> Column:
    """Numbers that can be issued, counted without gaps: areas 001 to 899 but
    666, groups from 01 and serials from 0001."""
    area, group, serial = (F.split(value, "-")[i].cast("long") for i in range(3))
    place = area - 1 - (area > 666).cast("long")
    moved = _permuted(place * 99 + group - 1, serial - 1, (F.lit(898 * 99), F.lit(9999)), key, "social")

    def write(s: Column) -> Column:
        place = F.floor(s["l"] / 99)
        area = place + 1 + (place >= 665).cast("long")
        return F.concat_ws("-", *(F.lpad(part.cast("string"), n, "0") for part, n in ((area, 3), (s["l"] % 99 + 1, 2), (s["r"] + 1, 4))))

    return F.transform(F.array(moved), write)[0]


def _national(value: Column, key: Column) -> Column:
    """All digits but those that the format restricts: a leading zero and the
    next, or the first of a North American area and exchange code."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    before = F.length(digits) - 9

    def spread(free: Column) -> Column:
        return F.concat(F.substr(digits, F.lit(1), before), F.substr(free, F.lit(1), F.lit(2)),
                        F.substr(digits, before + 3, F.lit(1)), F.substr(free, F.lit(3)))

    american = F.concat(F.substr(digits, before + 1, F.lit(2)), F.substr(digits, before + 4))
    zero = F.concat(F.substr(digits, F.lit(1), F.lit(2)), _digits_permuted(F.substr(digits, F.lit(3)), key, "national"))
    return _filled(value, F.when(digits.startswith("0"), zero).otherwise(
        F.transform(F.array(_digits_permuted(american, key, "national")), spread)[0]))


def iban_remainder(iban: Column) -> Column:
    """An IBAN's remainder modulo 97, which is 1 if it is valid."""
    turned = F.split(F.concat(F.substr(iban, F.lit(5)), F.substr(iban, F.lit(1), F.lit(4))), "")
    return F.aggregate(turned, F.lit(0), lambda rest, c: F.when(
        c.rlike("[0-9]"), rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + F.ascii(c) - 55) % 97)


def _iban(value: Column, key: Column) -> Column:
    """Country and letters stay; the check digits are those of the new number."""
    iban = F.regexp_replace(value, " ", "")
    country, account = F.substr(iban, F.lit(1), F.lit(2)), F.substr(iban, F.lit(5))
    digits = F.regexp_replace(account, "[^0-9]", "")

    def with_check(new: Column) -> Column:
        rest = iban_remainder(F.concat(country, F.lit("00"), _filled(account, new)))
        return F.concat(F.lpad((98 - rest).cast("string"), 2, "0"), new)

    whole = F.transform(F.array(_digits_permuted(digits, key, "iban")), with_check)[0]
    return F.when((iban_remainder(iban) == 1) & (F.length(digits) > 1), _filled(value, whole)).otherwise(value)


def _address(value: Column, key: Column) -> Column:
    part = F.transform(F.split(value, "[.]"), lambda p: p.cast("int"))
    size = F.lit(65536)
    pair = _permuted(part[0] * 256 + part[1], part[2] * 256 + part[3], (size, size), key, "address")
    return F.transform(F.array(pair), lambda s: F.concat_ws(
        ".", F.floor(s["l"] / 256), s["l"] % 256, F.floor(s["r"] / 256), s["r"] % 256))[0]


def _date(value: Column, key: Column) -> Column:
    """Written as before: ISO, or day first, or month first where only that
    exists; without leading zeros if the value lacks one."""
    mark = F.regexp_extract(value, "[./-]", 0)
    parts = F.split(value, "[./-]")

    def put(d: Column, order: str) -> Column:
        short = order.replace("MM", "M").replace("dd", "d")
        return F.replace(F.when(F.length(value) == 10, F.date_format(d, order)).otherwise(F.date_format(d, short)), F.lit(" "), mark)

    written = {
        "iso": (F.concat_ws("-", parts[0], parts[1], parts[2]), lambda d: put(d, "yyyy MM dd")),
        "day": (F.concat_ws("-", parts[2], parts[1], parts[0]), lambda d: put(d, "dd MM yyyy")),
        "month": (F.concat_ws("-", parts[2], parts[0], parts[1]), lambda d: put(d, "MM dd yyyy")),
    }
    iso = value.rlike("^[0-9]{4}")
    first, (small, large) = F.lit(FIRST_DAY).cast("date"), DAY_PARTS

    def date(s: Column) -> Column:
        return F.date_add(first, (s["l"] * large + s["r"]).cast("int"))

    def step(s: Column) -> Column:
        return _permuted(s["l"], s["r"], (F.lit(small), F.lit(large)), key, "date")

    def moved(name: str) -> Column:
        text, write = written[name]
        day = F.datediff(text.try_cast("date"), first)
        start = F.struct(F.floor(day / large).cast("long").alias("l"), (day % large).cast("long").alias("r"))
        if name == "month":  # read as such only because the day is over 12, so the new day must be too
            end = F.aggregate(F.sequence(F.lit(1), F.lit(MOST_STEPS)), F.struct(start["l"].alias("l"), start["r"].alias("r"), F.lit(False).alias("done")),
                              lambda s, _: F.when(s["done"], s).otherwise(F.transform(F.array(step(s)), lambda n: F.struct(
                                  n["l"].alias("l"), n["r"].alias("r"), (F.dayofmonth(date(n)) > 12).alias("done")))[0]))
        else:
            end = step(start)
        return F.transform(F.array(end), lambda s: write(date(s)))[0]

    def when_real(name: str) -> Column:
        return F.when(written[name][0].try_cast("date").isNotNull(), moved(name))

    return F.when(iso, F.coalesce(when_real("iso"), value)).otherwise(F.coalesce(when_real("day"), when_real("month"), value))


def _digest(value: Column, key: Column, length: Column) -> Column:
    """``length`` hexadecimal digits that depend on the key and the value."""
    return F.substr(F.array_join(F.transform(F.sequence(F.lit(0), F.floor(length / 64).cast("int")), lambda i: F.sha2(
        F.concat_ws("|", key, i, value), 256)), ""), F.lit(1), length)


def _email(value: Column, key: Column) -> Column:
    small = F.lower(value)
    return F.concat(F.lit("u"), _digest(small, key, F.lit(12)), F.lit("@d"),
                    _digest(F.substring_index(small, "@", -1), key, F.lit(8)), F.lit(".invalid"))


def _secret(value: Column, key: Column) -> Column:
    same = _digest(F.lower(value), key, F.length(value))
    return F.when(value == F.upper(value), F.upper(same)).otherwise(same)


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one string that ``ANY_PATTERN`` found."""
    def is_kind(kind: str) -> Column:
        return value.rlike(f"^(?:{PATTERNS[kind]})$")

    return (F.when(value.contains("@"), _email(value, key)).when(is_kind("secret"), _secret(value, key))
            .when(is_kind("date"), _date(value, key)).when(is_kind("address"), _address(value, key))
            .when(is_kind("social"), _social(value, key)).when(is_kind("phone"), _number(value, key))
            .when(is_kind("national"), _national(value, key)).when(is_kind("iban"), _iban(value, key))
            .otherwise(_card(value, key)))


def pseudonymize(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``docs`` with personal data in ``column`` replaced; all else is kept.

    Null texts stay null, and a text without personal data stays as it is.
    Equal values have equal pseudonyms wherever they occur, for one ``key``;
    keep the key secret, since it links pseudonyms to values.
    """
    text, secret = F.col(f"`{column}`"), F.lit(key)
    found = F.regexp_extract_all(text, F.lit(ANY_PATTERN), F.lit(0))
    renamed = F.transform(found, lambda value: pseudonym(value, secret))
    between = F.split(text, ANY_PATTERN, -1)
    return docs.withColumn(column, F.when(text.rlike(ANY_PATTERN), F.array_join(F.zip_with(
        between, renamed, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")).otherwise(text))
