"""Format-preserving pseudonyms for personal data, in DataFrame functions only.

Card and bank account numbers with right check digits, social security and phone
numbers, IP addresses and valid dates are permuted within their own format by a keyed Feistel network, so equal
values stay equal in every document, different ones stay different, and valid
ones stay valid. E-mail addresses and secrets, which have no such format, get
keyed digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: One pattern per kind; of values that begin at one place, the first kind wins.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63}){1,8}",
    "date": r"(?<![\d.-])(?:\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})(?![\d-])",
    "social": r"(?<![\p{L}\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\p{L}\d-])",
    "phone": r"(?<![\p{L}\d])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)|(?<![\p{L}\d])\+\d{10,14}(?!\d)"
    r"|(?<![\p{L}\d])\+(?=(?:[ ().-]{0,2}\d){8})\d{1,3}[ .-]?(?:\(\d{1,5}\)|\d{1,5})(?:[ .-]?\d{2,8}){1,4}(?!\d)",
    "address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\.?\d)",
    "address6": r"(?<![\p{L}\d:])(?=[A-Fa-f:]{0,24}\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
    r"|(?=(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\p{L}\d:]))[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5}::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})?)(?![\p{L}\d:])",
    "account": r"(?<![\p{L}\d])[A-Z]{2}\d\d(?:(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?|[A-Z0-9]{11,30})(?![\p{L}\d])",
    "card": r"(?<![\p{L}\d])(?:(?:\d{4}[ -]){3}\d{4}|\d{13,19})(?![\p{L}\d])",
    "secret": r"\bAKIA[0-9A-Z]{16}\b|(?<=(?i:password|passwd|secret|api_key)=)[^\s\"']{6,}+"
    r"|(?<=(?i:password|passwd|api_key): ?)(?=[^\s\"'\d]*+\d)[^\s\"']{6,}+"
    r"|(?<![\p{L}\d])(?=[0-9]*+[A-Fa-f])(?=[A-Fa-f]*+[0-9])[0-9A-Fa-f]{16,}+(?![\p{L}\d])",
}
#: Country codes of phone numbers: of one digit, of two, and all others of three.
COUNTRY_CODE = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
ANY = "|".join(PATTERNS.values())
#: What every such value has in it; most texts have none of these and are not searched further.
HINT = r"[@\d=]|AKIA"
#: The Gregorian calendar repeats after 400 years, whose days are this product.
CALENDAR = (189, 773)


def keyed(key: str, *parts: Column | str) -> Column:
    """A digest of the parts under the key, as hex digits."""
    return F.sha2(F.concat_ws("|", F.lit(key), *[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts]), 256)


def permuted(left: Column, right: Column, sizes: tuple[Column, Column], key: str, kind: str) -> Column:
    """A keyed one-to-one map of pairs (left < sizes[0], right < sizes[1]): a Feistel network."""

    def turn(pair: Column, number: Column) -> Column:
        size = F.when(number % 2 == 1, sizes[0]).otherwise(sizes[1])
        digest = keyed(key, kind, number, *sizes, pair["right"])
        noise = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
        return F.struct(pair["right"].alias("left"), F.pmod(pair["left"] + F.pmod(noise, size), size).alias("right"))

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def only_digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def refilled(value: Column, digits: Column) -> Column:
    """The value with its digits replaced, in order, by the given ones."""

    def put(state: Column, char: Column) -> Column:
        is_digit = char.between("0", "9")
        taken = F.when(is_digit, F.substr(digits, state["at"], F.lit(1))).otherwise(char)
        return F.struct(F.concat(state["out"], taken).alias("out"), (state["at"] + is_digit.cast("int")).alias("at"))

    return F.aggregate(F.split(value, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("at")), put, lambda s: s["out"])


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """A keyed one-to-one map of digit strings of one length, up to 36 digits."""
    cut = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - cut
    sizes = F.pow(F.lit(10), cut).cast("long"), F.pow(F.lit(10), rest).cast("long")
    pair = permuted(F.substr(digits, F.lit(1), cut), F.substr(digits, cut + 1), sizes, key, kind)
    return F.concat(F.lpad(pair["left"].cast("string"), cut, "0"), F.lpad(pair["right"].cast("string"), rest, "0"))


def check_digit(digits: Column) -> Column:
    """The digit that completes a card number."""

    def add(total: Column, char: Column) -> Column:
        doubled = char.cast("int") * 2
        value = F.when(total["double"], doubled - F.when(doubled > 9, 9).otherwise(0)).otherwise(char.cast("int"))
        return F.struct((total["sum"] + value).alias("sum"), (~total["double"]).alias("double"))

    start = F.struct(F.lit(0).alias("sum"), F.lit(True).alias("double"))
    total = F.aggregate(F.split(F.reverse(digits), ""), start, add, lambda s: s["sum"])
    return F.pmod(-total, F.lit(10)).cast("string")


def new_card(value: Column, key: str) -> Column:
    """Another valid number in the same grouping; a wrong check digit means it is no card."""
    digits = only_digits(value)
    body = F.substr(digits, F.lit(1), F.length(digits) - 1)
    other = permuted_digits(body, key, "card")
    return F.when(F.right(digits, F.lit(1)) == check_digit(body), refilled(value, F.concat(other, check_digit(other)))).otherwise(value)


def new_phone(value: Column, key: str) -> Column:
    """All digits change but those of a country code."""
    digits = only_digits(value)
    code = F.when(value.startswith("+"), F.regexp_extract(digits, COUNTRY_CODE, 0)).otherwise("")
    return refilled(value, F.concat(code, permuted_digits(F.substr(digits, F.length(code) + 1), key, "phone")))


def new_social(value: Column, key: str) -> Column:
    """Another number that could have been issued: no part is zero, and the first is neither 666 nor from 900 on."""
    area, group, serial = (F.split(value, "-")[i].cast("int") for i in range(3))
    place = (area - 1 - (area > 666).cast("int")) * 99 + group - 1
    pair = permuted(place, serial - 1, (F.lit(898 * 99), F.lit(9999)), key, "social")
    first = F.floor(pair["left"] / 99) + 1
    numbers = (first + (first >= 666).cast("int"), 3), (pair["left"] % 99 + 1, 2), (pair["right"] + 1, 4)
    return F.concat_ws("-", *[F.lpad(n.cast("string"), width, "0") for n, width in numbers])


def remainder_97(text: Column) -> Column:
    """The remainder by 97 of a number whose letters stand for 10 to 35."""

    def add(rest: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (rest * F.when(number > 9, 100).otherwise(10) + number) % 97

    return F.aggregate(F.split(text, ""), F.lit(0), add)


def new_account(value: Column, key: str) -> Column:
    """Another valid account number of the same country and grouping; null if the check digits are wrong."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    country, body = F.left(plain, F.lit(2)), F.substr(plain, F.lit(5))
    other = refilled(body, permuted_digits(only_digits(body), key, "account"))
    check = F.lpad((98 - remainder_97(F.concat(other, country, F.lit("00")))).cast("string"), 2, "0")
    valid = remainder_97(F.concat(body, F.left(plain, F.lit(4)))) == 1
    return F.when(valid & (F.length(only_digits(body)) > 1), refilled(value, F.concat(check, only_digits(other))))


def new_address6(value: Column, key: str) -> Column:
    """Another address in full form; the short and full forms of one address get the same."""
    ends = F.transform(F.split(value, "::"), lambda end: F.filter(F.split(end, ":"), lambda part: part != ""))
    after = F.coalesce(F.get(ends, 1), F.array().cast("array<string>"))
    zeros = F.array_repeat(F.lit("0"), 8 - F.size(ends[0]) - F.size(after))
    parts = F.transform(F.concat(ends[0], zeros, after), lambda part: F.conv(part, 16, 10).cast("long"))
    size, numbers = F.lit(1 << 32), []
    for i in (0, 4):
        pair = permuted(parts[i] * 65536 + parts[i + 1], parts[i + 2] * 65536 + parts[i + 3], (size, size), key, f"address6-{i}")
        numbers += [part for side in ("left", "right") for part in (F.floor(pair[side] / 65536), pair[side] % 65536)]
    return F.concat_ws(":", *[F.lower(F.hex(n.cast("long"))) for n in numbers])


def new_address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    size = F.lit(1 << 16)
    pair = permuted(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], (size, size), key, "address")
    numbers = [F.floor(pair["left"] / 256), pair["left"] % 256, F.floor(pair["right"] / 256), pair["right"] % 256]
    return F.concat_ws(".", *[n.cast("string") for n in numbers])


def new_date(value: Column, key: str) -> Column:
    """Another day of the same 400 years, written alike; an impossible date stays."""
    shape = (
        F.when(value.contains("-"), "yyyy-MM-dd").when(value.contains("/"), "dd/MM/yyyy").otherwise("dd.MM.yyyy")
    )
    day = F.coalesce(*[F.try_to_date(value, f) for f in ("yyyy-MM-dd", "dd/MM/yyyy", "dd.MM.yyyy")])
    first = F.lit("1800-01-01").cast("date")
    number, days = F.datediff(day, first), CALENDAR[0] * CALENDAR[1]
    within = F.pmod(number, F.lit(days))
    pair = permuted(F.floor(within / CALENDAR[1]), within % CALENDAR[1], (F.lit(CALENDAR[0]), F.lit(CALENDAR[1])), key, "date")
    other = F.date_add(first, (number - within + pair["left"] * CALENDAR[1] + pair["right"]).cast("int"))
    written = F.when(shape == "yyyy-MM-dd", F.date_format(other, "yyyy-MM-dd"))
    written = written.when(shape == "dd/MM/yyyy", F.date_format(other, "dd/MM/yyyy")).otherwise(F.date_format(other, "dd.MM.yyyy"))
    return F.when(day.isNull(), value).otherwise(written)


def new_secret(value: Column, key: str) -> Column:
    """Hex digits of the same length, in capitals where the value has no small letters."""
    digits = F.substr(F.repeat(keyed(key, "secret", value), F.ceil(F.length(value) / 64).cast("int")), F.lit(1), F.length(value))
    return F.when(F.upper(value) == value, F.upper(digits)).otherwise(digits)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value found by PATTERNS."""
    email = F.concat(F.lit("user-"), F.substring(keyed(key, "email", F.lower(value)), 1, 12), F.lit("@example.invalid"))
    no_account = F.when(value.rlike(rf"^(?:{PATTERNS['secret']})$"), new_secret(value, key)).otherwise(value)
    return (
        F.when(value.contains("@"), email)
        .when(value.rlike(rf"^(?:{PATTERNS['date']})$"), new_date(value, key))
        .when(value.rlike(rf"^(?:{PATTERNS['social']})$"), new_social(value, key))
        .when(value.rlike(rf"^(?:{PATTERNS['phone']})$"), new_phone(value, key))
        .when(value.rlike(rf"^(?:{PATTERNS['address']})$"), new_address(value, key))
        .when(value.rlike(rf"^(?:{PATTERNS['address6']})$"), new_address6(value, key))
        .when(value.rlike(rf"^(?:{PATTERNS['account']})$"), F.coalesce(new_account(value, key), no_account))
        .when(value.rlike(rf"^(?:{PATTERNS['card']})$"), new_card(value, key))
        .otherwise(new_secret(value, key))
    )


def pseudonymise(rows: DataFrame, key: str, column: str = "text", count: str = "n_replaced") -> DataFrame:
    """Replace the personal data in ``column`` and add ``count``, the values replaced.

    Texts without personal data, empty ones and nulls stay as they are, with
    count 0. The key decides all pseudonyms: keep it secret, and keep it the same
    for texts whose values should stay linked.
    """
    text = F.col(column)
    marked = F.coalesce(text.rlike(HINT) & text.rlike(ANY), F.lit(False))
    found = F.when(marked, F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    pieces = rows.withColumns({"_found": found, "_between": F.when(marked, F.split(text, ANY, -1))})
    given = pieces.withColumn("_given", F.transform("_found", lambda value: pseudonym(value, key)))
    joined = F.array_join(
        F.flatten(F.transform("_between", lambda part, i: F.array(part, F.coalesce(F.get("_given", i), F.lit(""))))), ""
    )
    changed = F.size(F.filter(F.arrays_zip("_found", "_given"), lambda x: x["_found"] != x["_given"]))
    result = given.withColumns({
        column: F.when(F.col("_found").isNull(), text).otherwise(joined),
        count: F.when(F.col("_found").isNull(), 0).otherwise(changed).cast("long"),
    })
    return result.drop("_found", "_between", "_given")
