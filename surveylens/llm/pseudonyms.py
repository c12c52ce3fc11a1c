"""Replace personal numbers and dates by keyed pseudonyms of the same format.

A value is a row of digits, each with its own base: decimal digits for cards
and phones, bytes for network addresses, letters and digits for the name in
a mail address, and two digits that count days for dates.  A Feistel network
permutes the rows of digits: one half is shifted by numbers that a keyed hash
makes of the other half, in turn.  Separators take no part and stay in their
places.  So a pseudonym is valid in its format, equal values get equal
pseudonyms in every document and spelling, and whoever holds the key can undo
it.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylens.llm.text import free_name, read

ROUNDS = 8
LETTERS = "abcdefghijklmnopqrstuvwxyz"
MAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
_YEAR, _MONTH, _DAY = r"(?:19|20)\d\d", r"(?:0[1-9]|1[0-2])", r"(?:0[1-9]|[12]\d|3[01])"
#: 2021-12-31, 31.12.2021 or 12/31/2021.
DATE = rf"(?:{_YEAR}-{_MONTH}-{_DAY}|{_DAY}\.{_MONTH}\.{_YEAR}|{_MONTH}/{_DAY}/{_YEAR})(?!\d)"
SOCIAL_SECURITY = r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?!\d)"
#: Letters stand in the first four places after the check digits only, as in most countries.
ACCOUNT = r"[A-Z]{2}\d\d ?[A-Z0-9]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?(?![A-Za-z0-9])"
#: Written with +1 or brackets, any three digits are an area code.
PHONE = r"(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|[2-9]\d\d[ .-])|\+1[ .-]?\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
CARD = r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
ANY = (rf"(?<![A-Za-z0-9._%+-]){MAIL}|(?<![\d.]){ADDRESS}|(?<!\d){DATE}|(?<![\d(]){PHONE}|"
       rf"(?<!\d){SOCIAL_SECURITY}|(?<![A-Za-z0-9]){ACCOUNT}|(?<!\d){CARD}")

#: The session setting that holds the key.
KEY_SETTING = "spark.surveylens.pseudonyms.key"

#: Days from 1900-01-01 to 2099-12-31 are 319 * 229, so two digits of these bases count them.
FIRST_DAY, DAY_BASES = "1900-01-01", (319, 229)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def permuted(digits: Column, bases: Column, key: str, undo: bool = False) -> Column:
    """A keyed permutation of all rows of digits (array of long) with these bases."""
    def shifted(values: Column, of: Column, by: Column, turn: Column) -> Column:
        noise = F.sha2(F.concat_ws(",", F.lit(key), turn.cast("string"), F.array_join(by.cast("array<string>"), ","),
                                   F.array_join(of.cast("array<string>"), ",")), 256)
        return _let(noise, lambda n: F.transform(values, lambda v, i: F.pmod(
            v + (-1 if undo else 1) * F.conv(F.substring(n, F.pmod(i * 5, F.lit(53)) + 1, F.lit(12)), 16, 10)
            .cast("long"), F.get(of, i))))

    def turned(s: Column, turn: Column) -> Column:
        if undo:
            return F.struct(shifted(s["b"], s["of_b"], s["a"], turn).alias("a"), s["of_b"].alias("of_a"),
                            s["a"].alias("b"), s["of_a"].alias("of_b"))
        return F.struct(s["b"].alias("a"), s["of_b"].alias("of_a"),
                        shifted(s["a"], s["of_a"], s["b"], turn).alias("b"), s["of_a"].alias("of_b"))

    half = F.floor(F.size(digits) / 2).cast("int")
    start = F.struct(F.slice(digits, F.lit(1), half).alias("a"), F.slice(bases, F.lit(1), half).alias("of_a"),
                     F.slice(digits, half + 1, F.size(digits)).alias("b"),
                     F.slice(bases, half + 1, F.size(digits)).alias("of_b"))
    turns = F.array(*[F.lit(t) for t in (range(ROUNDS, 0, -1) if undo else range(1, ROUNDS + 1))])
    return F.aggregate(turns, start, turned, lambda s: F.concat(s["a"], s["b"]))


def _characters(value: Column, key: str, undo: bool) -> Column:
    """Permute digits, small letters and capitals in their places; other characters stay."""
    known = F.lit("0123456789" + LETTERS + LETTERS.upper())

    def moved(chars: Column) -> Column:
        place = F.transform(chars, lambda c: F.position(c, known).cast("long") - 1)
        first = lambda p: F.when(p < 10, 0).when(p < 36, 10).otherwise(36).cast("long")
        digits = F.transform(place, lambda p: F.when(p < 0, 0).otherwise(p - first(p)).cast("long"))
        bases = F.transform(place, lambda p: F.when(p < 0, 1).when(p < 10, 10).otherwise(26).cast("long"))
        return F.array_join(F.zip_with(chars, permuted(digits, bases, key, undo), lambda c, d: _let(
            F.position(c, known).cast("long") - 1, lambda p: F.when(p < 0, c).otherwise(
                F.substring(known, (first(p) + d + 1).cast("int"), F.lit(1))))), "")

    return _let(F.regexp_extract_all(value, F.lit("(?s)."), F.lit(0)), moved)


def _parts(value: Column, pattern: str) -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), F.lit(0))


def _refilled(value: Column, pattern: str, new: Column) -> Column:
    """``value`` with its characters of ``pattern`` replaced by those of the array ``new``, in turn."""
    return F.array_join(F.zip_with(F.split(value, pattern, -1), new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")


def _decimals(digits: Column, key: str, undo: bool) -> Column:
    """Permute an array of decimal digits, given and returned as text."""
    return permuted(digits.cast("array<bigint>"), F.transform(digits, lambda _: F.lit(10).cast("long")), key, undo).cast("array<string>")


def account_check(country: Column, number: Column) -> Column:
    """The two check digits of an international bank account number."""
    known = F.lit("0123456789" + LETTERS.upper())
    place = F.transform(_parts(F.concat(number, country, F.lit("00")), "."), lambda c: F.position(c, known) - 1)
    rest = F.aggregate(place, F.lit(0), lambda a, p: (a * F.when(p < 10, 10).otherwise(100) + p) % 97)
    return F.lpad((98 - rest).cast("string"), 2, "0")


def check_digit(number: Column) -> Column:
    """The digit that makes ``number`` followed by it pass the Luhn check; other characters don't count."""
    digits = F.reverse(F.regexp_extract_all(number, F.lit(r"\d"), F.lit(0)))
    parts = F.transform(digits, lambda d, i: _let(d.cast("int") * F.when(i % 2 == 0, 2).otherwise(1),
                                                  lambda x: F.when(x > 9, x - 9).otherwise(x)))
    return F.pmod(-F.aggregate(parts, F.lit(0), lambda a, b: a + b), F.lit(10)).cast("string")


def pseudonym(value: Column, key: str, undo: bool = False) -> Column:
    """The pseudonym of one matched value; the value itself if it is not valid in its format."""
    name, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    octets = F.split(value, r"\.").cast("array<bigint>")
    address = F.array_join(permuted(octets, F.array_repeat(F.lit(256).cast("long"), 4), key, undo)
                           .cast("array<string>"), ".")
    iso = F.regexp_replace(F.regexp_replace(value, r"^(\d\d)\.(\d\d)\.(\d{4})$", "$3-$2-$1"), r"^(\d\d)/(\d\d)/(\d{4})$", "$3-$1-$2")
    day = F.datediff(F.try_to_timestamp(iso, F.lit("yyyy-MM-dd")).cast("date"), F.lit(FIRST_DAY).cast("date"))
    n, m = DAY_BASES
    date = _let(permuted(F.array(F.floor(day / m).cast("long"), (day % m).cast("long")),
                         F.array(F.lit(n).cast("long"), F.lit(m).cast("long")), key, undo),
                lambda d: F.date_add(F.lit(FIRST_DAY).cast("date"), (F.get(d, F.lit(0)) * m + F.get(d, F.lit(1)))
                                     .cast("int")))
    date = _let(date, lambda d: F.when(value.contains("."), F.date_format(d, "dd.MM.yyyy"))
                .when(value.contains("/"), F.date_format(d, "MM/dd/yyyy")).otherwise(d.cast("string")))
    # The country code and the first digit of the area code stay.
    phone = _let(_parts(value, r"\d"), lambda d: _refilled(value, r"\d", F.concat(
        F.slice(d, F.lit(1), F.size(d) - 9), _decimals(F.slice(d, F.size(d) - 8, F.lit(9)), key, undo))))
    # Area numbers 1 to 899 but for 666, then two and four digits other than zero.
    three = F.split(value, "-").cast("array<bigint>")
    area = F.get(three, F.lit(0))
    security = _let(permuted(F.array(area - F.when(area > 666, 2).otherwise(1), F.get(three, F.lit(1)) - 1, F.get(three, F.lit(2)) - 1),
                             F.array(*[F.lit(n).cast("long") for n in (898, 99, 9999)]), key, undo),
                    lambda d: F.format_string("%03d-%02d-%04d", F.get(d, F.lit(0)) + F.when(F.get(d, F.lit(0)) >= 665, 2).otherwise(1),
                                              F.get(d, F.lit(1)) + 1, F.get(d, F.lit(2)) + 1))
    bare = F.replace(value, F.lit(" "), F.lit(""))
    country, number = F.substring(bare, 1, 2), F.substring(bare, F.lit(5), F.length(bare))
    account = _let(_characters(number, key, undo), lambda n: _refilled(
        value, "[A-Z0-9]", _parts(F.concat(country, account_check(country, n), n), ".")))
    # The first digit of a card stays, the last one follows from the others.
    digits = F.array_join(_parts(value, r"\d"), "")
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    card = _let(F.concat(F.substring(body, 1, 1), F.array_join(_decimals(
        _parts(F.substring(body, F.lit(2), F.length(body)), "."), key, undo), "")),
        lambda b: _refilled(value, r"\d", _parts(F.concat(b, check_digit(b)), ".")))
    return (F.when(value.contains("@"), F.concat(_characters(name, key, undo), F.lit("@"), host))
            .when(value.rlike(f"^{ADDRESS}$"), address)
            .when(value.rlike(f"^{DATE}$"), F.coalesce(date, value))
            .when(value.rlike(f"^{PHONE}$"), phone)
            .when(value.rlike(f"^{SOCIAL_SECURITY}$"), security)
            .when(value.rlike("^[A-Z]"), F.when(account_check(country, number) == F.substring(bare, 3, 2), account).otherwise(value))
            .when(check_digit(body) == F.substring(value, -1, 1), card)
            .otherwise(value))


def pseudonymise(docs: DataFrame, key: str, undo: bool = False) -> DataFrame:
    """Replace the personal values in ``text``; ``n_replaced`` counts those that changed.

    Covered are mail addresses (the name part), IPv4 addresses, dates from 1900 to 2099 written like
    2021-12-31, 31.12.2021 or 12/31/2021, North American phone numbers, US social security numbers,
    and card and international account numbers with right check digits.  Other numbers stay.  A null
    text stays null with ``n_replaced`` 0; an existing column of that name is replaced.
    """
    docs = docs.drop("n_replaced")
    old, new = free_name(docs, "_old"), free_name(docs, "_new")
    found = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    values = docs.withColumn(old, F.when(F.col("text").rlike(ANY), found))
    values = values.withColumn(new, F.transform(old, lambda v: pseudonym(v, key, undo)))
    changed = F.size(F.filter(F.zip_with(old, new, lambda a, b: a != b), lambda x: x))
    return (values.withColumn("n_replaced", F.when(F.col(old).isNull(), 0).otherwise(changed))
            .withColumn("text", F.when(F.col(old).isNull(), F.col("text")).otherwise(_refilled(F.col("text"), ANY, F.col(new))))
            .select(*docs.columns, "n_replaced"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal numbers, dates and mail names replaced.

    The key is the setting ``spark.surveylens.pseudonyms.key``.  Without it, each call draws a key of its own
    and forgets it: values stay linked within the result, and nobody can undo it.
    """
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    return pseudonymise(read(spark, folder, "documents").select("doc_id", "text"), key)
