"""Pseudonyms for personal data in texts that keep its format.

Numbers and dates that pass their own check (a card's check digit, an address's four bytes, a day of the
calendar) are permuted by a keyed Feistel network among the valid values of the same format. The
same value gets the same pseudonym in every document, two values never share one, and nobody without the
key can tell which was which. E-mail addresses and secrets in hexadecimal have no number to permute:
they get keyed hashes in their form. Everything is a column expression; no Python runs on the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A letter or digit before the start would make the find a part of something else.
ALONE = r"(?<![\p{L}\p{N}_])"
BYTE = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
EMAIL = r"[\p{L}\p{N}][\p{L}\p{N}._%+-]*+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
SECRET = r"[0-9a-fA-F]{32,}(?![\p{L}\p{N}])"
ADDRESS = rf"(?:{BYTE}\.){{3}}{BYTE}(?!\.?[0-9])"
PHONE = (
    r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,4}(?![0-9])"
    r"|(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])"
)
SOCIAL = r"[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])"
CARD = r"[0-9]{4}(?:[ -][0-9]{4}){3}(?![0-9])|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}(?![0-9])|[0-9]{13,19}(?![\p{L}\p{N}])"
ACCOUNT = r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])"
ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9])"
DOT_DATE = r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}(?![0-9])"
US_DATE = r"[0-9]{2}/[0-9]{2}/[0-9]{4}(?![0-9])"
OTHERS = "|".join([SECRET, ACCOUNT, ADDRESS, PHONE, SOCIAL, CARD, ISO_DATE, DOT_DATE, US_DATE])
#: An underscore may stand before an e-mail address, as emphasis.
FINDS = rf"(?<![\p{{L}}\p{{N}}]){EMAIL}|{ALONE}(?:{OTHERS})"
#: Country codes of phone numbers, none of which begins another.
COUNTRY = r"^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"

ROUNDS = 10
#: Dates are permuted among the days from this one on. 28 years always have 10,227 days between 1901 and
#: 2099, so seven times that is a product of two numbers of like size, as the network needs.
FIRST_DAY = "1904-01-01"
DAYS = (147, 487)


def _feistel(left: Column, right: Column, sizes: tuple[Column, Column], tweak: Column) -> Column:
    """Permute the pairs below ``sizes``: each half in turn is shifted by a keyed hash of the other."""

    def shifted(half: Column, by: Column, size: Column, i: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", tweak, i.cast("string"), by.cast("string")), 256)
        return (half + F.conv(F.substring(digest, 1, 14), 16, 10).cast("long")) % size

    def step(pair: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(
            F.when(even, shifted(pair["a"], pair["b"], sizes[0], i)).otherwise(pair["a"]).alias("a"),
            F.when(even, pair["b"]).otherwise(shifted(pair["b"], pair["a"], sizes[1], i)).alias("b"),
        )

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def _let(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _permuted_digits(digits: Column, tweak: Column) -> Column:
    """A string of 2 to 36 digits permuted among those of its length."""
    size = F.length(digits)
    half = (size / 2).cast("int")
    powers = F.array(*[F.lit(10**n).cast("long") for n in range(19)])
    pair = _feistel(
        F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, size),
        (F.get(powers, half), F.get(powers, size - half)), F.concat_ws("|", tweak, size.cast("string")),
    )
    return _let(pair, lambda p: F.concat(
        F.lpad(p["a"].cast("string"), half, "0"), F.lpad(p["b"].cast("string"), size - half, "0")
    ))


def _refilled(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced in order by ``digits``."""

    def put(done: Column, char: Column) -> Column:
        digit = char.between("0", "9")
        return F.struct(
            F.concat(done["text"], F.when(digit, F.substring(digits, done["next"], F.lit(1))).otherwise(char)).alias("text"),
            (done["next"] + digit.cast("int")).alias("next"),
        )

    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    return F.aggregate(F.split(form, ""), start, put, lambda done: done["text"])


def _card(found: Column, digits: Column, tweak: Column) -> Column:
    """All digits but the last are permuted; the last is the one that makes the number valid again."""
    body = _permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), tweak)
    ends = F.array(*[F.lit(str(n)) for n in range(10)])
    whole = _let(body, lambda b: F.get(F.filter(
        F.transform(ends, lambda e: F.concat(b, e)), lambda n: F.call_function("luhn_check", n)), F.lit(0)))
    return _refilled(found, whole)


def _remainder(account: Column) -> Column:
    """The number modulo 97 that a bank account's letters (A is 10) and digits make, country and check digits last."""
    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def add(sum_: Column, char: Column) -> Column:
        digit = char.between("0", "9")
        return F.when(digit, sum_ * 10 + F.ascii(char) - 48).otherwise(sum_ * 100 + F.ascii(char) - 55) % 97

    return F.aggregate(F.split(moved, ""), F.lit(0), add)


def _account(found: Column, tweak: Column) -> Column:
    """A valid international account number of the same country and form; one with wrong check digits stays."""

    def changed(account: Column) -> Column:
        body = F.substring(account, F.lit(5), F.length(account))
        new = _refilled(body, _permuted_digits(F.regexp_replace(body, "[^0-9]", ""), F.concat_ws("|", tweak, F.regexp_replace(account, "[0-9]", "0"))))
        country = F.substring(account, 1, 2)
        return _let(new, lambda b: F.concat(F.lpad((98 - _remainder(F.concat(country, F.lit("00"), b))).cast("string"), 2, "0"), b))

    return _let(F.replace(found, F.lit(" "), F.lit("")), lambda account: F.when(
        (_remainder(account) == 1) & account.rlike("[0-9]{2}.*[0-9].*[0-9]"),
        _refilled(found, F.regexp_replace(changed(account), "[^0-9]", "")),
    ).otherwise(found))


def _date(found: Column, form: str, tweak: Column) -> Column:
    """Another day in the same notation; what is no day of the calendar between 1904 and 2099 stays."""
    day = F.datediff(F.try_to_timestamp(found, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date"))

    def moved(d: Column) -> Column:
        pair = _feistel((d / DAYS[1]).cast("long"), d % DAYS[1], tuple(F.lit(n).cast("long") for n in DAYS), tweak)
        other = _let(pair, lambda p: F.date_add(F.lit(FIRST_DAY).cast("date"), (p["a"] * DAYS[1] + p["b"]).cast("int")))
        return F.when(d.between(0, DAYS[0] * DAYS[1] - 1), F.date_format(other, form)).otherwise(found)

    return F.coalesce(_let(day, moved), found)


def _pseudonym(found: Column, key: Column) -> Column:
    def is_a(pattern: str) -> Column:
        return found.rlike(f"^(?:{pattern})$")

    def tweak(kind: str) -> Column:
        return F.concat_ws("|", key, F.lit(kind))

    digits = F.regexp_replace(found, "[^0-9]", "")
    email = F.concat(F.lit("u"), F.substring(F.sha2(F.concat(tweak("email"), F.lower(found)), 256), 1, 16), F.lit("@example.com"))
    stream = F.transform(
        F.sequence(F.lit(0), F.floor(F.length(found) / 64).cast("int")),
        lambda i: F.sha2(F.concat_ws("|", tweak("secret"), F.lower(found), i.cast("string")), 256),
    )
    secret = F.substring(F.array_join(stream, ""), F.lit(1), F.length(found))
    parts = F.transform(F.split(found, r"\."), lambda b: b.try_cast("long"))
    sizes = (F.lit(65536).cast("long"), F.lit(65536).cast("long"))
    address = _let(parts, lambda b: _let(
        _feistel(F.get(b, F.lit(0)) * 256 + F.get(b, F.lit(1)), F.get(b, F.lit(2)) * 256 + F.get(b, F.lit(3)), sizes, tweak("address")),
        lambda p: F.concat_ws(".", *[x.cast("string") for half in (p["a"], p["b"]) for x in ((half / 256).cast("long"), half % 256)]),
    ))
    # By the digits alone, so that all notations of a number get the same pseudonym.
    code = F.when(found.startswith("+"), F.length(F.regexp_extract(digits, COUNTRY, 0))).otherwise(0)
    phone = _refilled(found, F.concat(
        F.substring(digits, F.lit(1), code), _permuted_digits(F.substring(digits, code + 1, F.length(digits)), tweak("phone"))
    ))
    return (
        F.when(found.contains("@"), email)
        .when(is_a(CARD), F.when(F.call_function("luhn_check", digits), _card(found, digits, tweak("card"))).otherwise(found))
        .when(is_a(ACCOUNT), _account(found, tweak("account")))
        .when(is_a(SECRET), F.when(found.rlike("[A-F]"), F.upper(secret)).otherwise(secret))
        .when(is_a(ADDRESS), address)
        .when(is_a(ISO_DATE), _date(found, "yyyy-MM-dd", tweak("date")))
        .when(is_a(DOT_DATE), _date(found, "dd.MM.yyyy", tweak("date")))
        .when(is_a(US_DATE), _date(found, "MM/dd/yyyy", tweak("date")))
        .when(is_a(SOCIAL), _refilled(found, _permuted_digits(digits, tweak("social"))))
        .when(F.length(digits).between(8, 20), phone)
        .otherwise(found)
    )


def pseudonymised(text: Column, key: str) -> Column:
    """``text`` with personal data replaced; null stays null, and a text without any stays as it is.

    Numbers that fail their check, such as long ones without a valid check digit, are left alone. A date with
    slashes is read month first. Keep ``key`` secret and the same for all runs whose documents are to stay linked.
    """
    pattern = F.lit(FINDS)
    cut = F.struct(F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"), F.split(text, FINDS, -1).alias("rest"))
    mended = _let(cut, lambda c: F.concat(
        F.get(c["rest"], F.lit(0)),
        F.array_join(F.transform(c["found"], lambda f, i: F.concat(_pseudonym(f, F.lit(key)), F.get(c["rest"], i + 1))), ""),
    ))
    return F.when(text.rlike(FINDS), mended).otherwise(text)
