"""Replace personal data in texts by format-preserving pseudonyms.

Candidates are found by one pattern and checked (card numbers by their check digit, dates by
the calendar). The variable characters of a value are permuted by a keyed Feistel network over
their own ranges: digits stay digits and letters stay letters, a card number keeps a right check digit
and a date stays a date. Equal values get equal pseudonyms in every document, different values
different ones. Everything is built from SQL functions.

Found are e-mail and IPv4 addresses, social security and card numbers, AKIA keys, quoted values of
at least eight characters that are assigned to a name like ``token`` or ``password``, phone numbers
in international form or in usual national groupings, and dates with the month as a number or
a name. Phone numbers without any separator need a leading +. Unquoted secrets, local numbers without
an area code, dates without a year and names of people are not found.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
# A date is a day counted from 1900-01-01 in 200 blocks of 365 days; others are left alone.
FIRST_DAY, DAY_BLOCKS, BLOCK_DAYS = "1900-01-01", 200, 365
# Years of two digits are those from 1970 to 2069, in 100 such blocks.
FIRST_SHORT_DAY, SHORT_DAY_BLOCKS = "1970-01-01", 100
# Twelve names a row.
MONTHS = """
january february march april may june july august september october november december
jan feb mar apr may jun jul aug sep oct nov dec
januar februar märz april mai juni juli august september oktober november dezember
janvier février mars avril mai juin juillet août septembre octobre novembre décembre
enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre
""".split()

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_YEAR, _DAY = r"(?:19|20)\d\d", r"[0-3]?\d"
_MONTH = f"(?iu:{'|'.join(sorted(set(MONTHS), key=lambda name: (-len(name), name)))})"
_DATES = [
    *(rf"{_YEAR}{dot}[01]?\d{dot}{_DAY}" for dot in (r"\.", "/")),
    *(rf"{_DAY}{dot}{_DAY}{dot}{_YEAR}|[0-3]\d{dot}[0-3]\d{dot}\d\d" for dot in (r"\.", "/")),
    rf"{_DAY}(?:\.|st|nd|rd|th|er)?[ -](?:de |of )?{_MONTH}[.,]?[ -](?:del? )?{_YEAR}",
    rf"(?=[A-Za-z]){_MONTH}\.? {_DAY}(?:st|nd|rd|th)?,? {_YEAR}",
]
# One more digit of a phone number, with what may stand before it.
_NEXT = r"(?:\)?[ \u00a0./-]?\(?\d)"
_COUNTRY = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}|\d)"
_PHONES = [
    # Countries whose numbers all have one length, so that a number that follows is not taken in.
    r"(?:(?<!\w)\+|(?<![\w.,+/-])00 ?(?=\d{1,3}[ .(/-]))(?:"
    rf"(?:(?:1|7|30|44|52|57|9[01])(?: ?\(0\))?{_NEXT}{{10}}"
    rf"|(?:27|3[134]|4[018]|61|351|42[01])(?: ?\(0\))?{_NEXT}{{9}}"
    rf"|(?:4[57]|65){_NEXT}{{8}})(?!\w)"
    rf"|[1-9]{_NEXT}{{7,14}}(?!\w|[./-]\d))",
    r"(?<!\w)(?:1[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}(?!\w)",
    r"(?<![\w.,+/-])(?:(?:1-)?\d{3}-\d{3}-\d{4}|(?:1\.)?\d{3}\.\d{3}\.\d{4}"
    r"|(?:1 )?[2-9]\d\d [2-9]\d\d \d{4})(?!\w|[./-]\d)",
    r"(?<![\w.,+/-])0[1-9](?:[ .-]\d\d){4}(?!\w|[./-]\d)",
    rf"(?<![\w.,+/-])(?=\(?0\d{{1,4}}\)?[ /-])\(?0[1-9]{_NEXT}{{7,10}}(?!\w|[./-]\d)",
    r"(?<![\w.,+/-])(?:[6-9]\d\d(?: \d\d){3}|[89]\d \d{3} \d\d \d\d|[5-9]\d\d-\d{3}-\d{3})(?!\w|[ ./-]\d)",
]
# Without possessive groups, each label of a very long address would take a frame of the stack.
_EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_ACCESS_KEY = r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)"
PATTERNS = {
    "email": _EMAIL,
    "access_key": _ACCESS_KEY,
    "secret": r"(?i:token|secret|passwor[dt]|passwd|pwd|passphrase|(?:api|access|private|auth)[_-]?key)"
    rf"""[\w-]*+["']?\s*+(?::|=>?)\s*+["'](?!(?:{_EMAIL}|{_ACCESS_KEY})["'])[^\s"']{{8,}}+["']""",
    "address": rf"(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?![\w]|\.\d)",
    "date": rf"(?<![\w-])(?:{_YEAR}-[01]\d-[0-3]\d|{_DAY}-{_DAY}-{_YEAR})(?![\w-])"
    rf"|(?<!\w|\d[./])(?:{'|'.join(_DATES)})(?!\w|[./]\d)",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<![\w.-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\w-])",
    "phone": "|".join(_PHONES),
}
ANY_VALUE = "|".join(PATTERNS.values())
_UPPER, _LOWER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def permute(values: Column, sizes: Column, key: str, kind: str) -> Column:
    """Permute ``values`` (each from 0 to below its entry in ``sizes``) with a keyed Feistel
    network: each round adds to one half a keyed hash of the other half."""
    half = F.floor(F.size(sizes) / 2).cast("int")

    def one_round(state: Column, number: Column) -> Column:
        first = number % 2 == 0
        other = F.when(first, F.slice(state, half + 1, F.size(state))).otherwise(
            F.slice(state, F.lit(1), half)
        )
        # Hashed once here, so that a long value takes no time that grows with its square.
        seed = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), number, F.array_join(other, ",")), 256)

        def shift(seed: Column) -> Column:
            def shifted(value: Column, at: Column) -> Column:
                noise = F.conv(F.substring(F.sha2(F.concat_ws("|", seed, at), 256), 1, 12), 16, 10)
                return F.when(
                    (at < half) == first, (value + noise.cast("long")) % F.get(sizes, at)
                ).otherwise(value)

            return F.transform(state, shifted)

        return _let(seed, shift)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), values, one_round)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _refill(shape: Column, digits: Column) -> Column:
    """Put ``digits`` in order into the digit places of ``shape``."""

    def fill(digits: Column) -> Column:
        def place(char: Column, at: Column) -> Column:
            rank = F.length(_digits(F.substring(shape, F.lit(1), at + 1)))
            return F.when(char.rlike(r"^\d$"), F.substring(digits, rank, F.lit(1))).otherwise(char)

        return F.array_join(F.transform(F.split(shape, ""), place), "")

    return _let(digits, fill)


def _permute_text(text: Column, key: str, kind: str, letters: int = 26) -> Column:
    """Permute digits and the first ASCII ``letters`` within their own class; keep the other characters."""

    def alphabet(char: Column) -> Column:
        return (
            F.when(char.rlike("^[0-9]$"), _DIGITS)
            .when(char.rlike(f"^[a-{_LOWER[letters - 1]}]$"), _LOWER[:letters])
            .when(char.rlike(f"^[A-{_UPPER[letters - 1]}]$"), _UPPER[:letters])
            .otherwise(char)
        )

    def moved(text: Column) -> Column:
        chars = F.split(text, "")
        values = F.transform(chars, lambda c: (F.instr(alphabet(c), c) - 1).cast("long"))
        sizes = F.transform(chars, lambda c: F.length(alphabet(c)).cast("long"))
        return F.zip_with(
            chars,
            _let(sizes, lambda known: permute(values, known, key, kind)),
            lambda c, value: F.substring(alphabet(c), value.cast("int") + 1, F.lit(1)),
        )

    return F.array_join(_let(text, moved), "")


def _luhn_sum(digits: Column) -> Column:
    """Check sum of a card number: from the right, every second digit counts double."""

    def counted(char: Column, at: Column) -> Column:
        value = char.cast("int") * (1 + at % 2)
        return value - F.when(value > 9, 9).otherwise(0)

    parts = F.transform(F.split(F.reverse(digits), ""), counted)
    return F.aggregate(parts, F.lit(0), lambda total, part: total + part)


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)

    def checked(body: Column) -> Column:
        check = (10 - _luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10
        return F.concat(body, check.cast("string"))

    body = _permute_text(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    replaced = _refill(value, _let(body, checked))
    return F.when(_luhn_sum(digits) % 10 == 0, replaced).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """Country code and leading zeros stay, and the first other digit does not become zero. So the
    national and the international form of a number keep the same digits."""
    country = F.regexp_extract(value, rf"^(?:(?:\+|00 ?){_COUNTRY}|1(?=[ .(-]))", 0)
    rest = F.substring(value, F.length(country) + 1, F.length(value))

    def moved(digits: Column) -> Column:
        body = F.split(F.regexp_replace(digits, "^0+", ""), "").cast("array<long>")
        least = F.transform(body, lambda _, at: (at == 0).cast("long"))
        permuted = _let(
            F.transform(least, lambda low: 10 - low),
            lambda sizes: permute(F.zip_with(body, least, lambda v, low: v - low), sizes, key, "phone"),
        )
        number = F.array_join(F.zip_with(permuted, least, lambda v, low: v + low), "")
        return F.concat(F.regexp_extract(digits, "^0*", 0), number)

    replaced = F.concat(country, _refill(rest, _let(_digits(rest), moved)))
    return F.when(_digits(rest).rlike("[1-9]"), replaced).otherwise(value)


def _secret(value: Column, key: str) -> Column:
    """Only the quoted part changes; a long hexadecimal one stays hexadecimal."""
    parts = r"""(?s)^(.*?[:=]>?\s*["'])(.*)(["'])$"""
    name, secret, end = (F.regexp_extract(value, parts, group) for group in (1, 2, 3))
    hexadecimal = secret.rlike("^(?:[0-9a-f]{16,}|[0-9A-F]{16,})$")
    permuted = F.when(hexadecimal, _permute_text(secret, key, "secret", letters=6))
    return F.concat(name, permuted.otherwise(_permute_text(secret, key, "secret")), end)


def _address(value: Column, key: str) -> Column:
    octets = F.split(value, r"\.").cast("array<long>")
    sizes = F.array_repeat(F.lit(256).cast("long"), 4)
    return F.array_join(permute(octets, sizes, key, "address"), ".")


def _date(value: Column, key: str) -> Column:
    """Another date in the same form. Numbers are read day first, and month first only where the
    second is no month; those become dates of which the same holds."""
    names = F.array(*map(F.lit, MONTHS))
    token = rf"\d+|{_MONTH}"

    def number(part: Column) -> Column:
        named = (F.array_position(names, F.lower(part)) - 1) % 12 + 1
        return F.when(part.rlike(r"^\d"), part.try_cast("int")).otherwise(named.cast("int"))

    def moved(parts: Column) -> Column:
        first, second, third = (number(F.get(parts, F.lit(at))) for at in range(3))
        year_first, short = F.length(F.get(parts, F.lit(0))) == 4, F.length(F.get(parts, F.lit(2))) == 2
        year_first &= F.get(parts, F.lit(0)).rlike(r"^\d")
        short &= ~year_first
        name_first, swapped = F.get(parts, F.lit(0)).rlike(r"^\D"), ~year_first & (second > 12)
        numbers_swapped = swapped & ~name_first
        month_first = name_first | swapped
        year = F.when(year_first, first).when(short, third + F.when(third < 70, 2000).otherwise(1900)).otherwise(third)
        month = F.when(month_first, first).otherwise(second)
        day = F.when(year_first, third).when(month_first, second).otherwise(first)
        start = F.when(short, FIRST_SHORT_DAY).otherwise(FIRST_DAY).cast("date")
        blocks = F.when(short, SHORT_DAY_BLOCKS).otherwise(DAY_BLOCKS).cast("long")

        def step(days: Column) -> Column:
            split = F.array(F.floor(days / BLOCK_DAYS), days % BLOCK_DAYS).cast("array<long>")
            sizes = F.array(blocks, F.lit(BLOCK_DAYS).cast("long"))
            return F.aggregate(
                permute(split, sizes, key, "date"),
                F.lit(0).cast("long"),
                lambda total, part: total * BLOCK_DAYS + part,
            ).cast("int")

        def again(days: Column, _: Column) -> Column:
            wrong = numbers_swapped & (F.dayofmonth(F.date_add(start, days)) <= 12)
            return F.when(wrong, step(days)).otherwise(days)

        def written(date: Column) -> Column:
            def put(part: Column, at: Column) -> Column:
                is_year = at == F.when(year_first, 0).otherwise(2)
                is_month = at == F.when(month_first, 0).otherwise(1)
                value = F.when(is_year, F.year(date)).when(is_month, F.month(date)).otherwise(F.dayofmonth(date))
                digits = F.when(is_year & short, value % 100).otherwise(value).cast("string")
                padded = F.lpad(digits, F.greatest(F.length(part), F.length(digits)), "0")
                known = F.array_position(names, F.lower(part)).cast("int")
                name = F.get(names, known - 1 - (known - 1) % 12 + F.month(date) - 1)
                name = F.when(part == F.upper(part), F.upper(name)).when(
                    part == F.lower(part), name
                ).otherwise(F.initcap(name))
                return F.when(part.rlike(r"^\d"), padded).otherwise(name)

            between = F.split(value, token, -1)
            filled = F.zip_with(between, F.transform(parts, put), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
            return F.array_join(filled, "")

        def replaced(days: Column) -> Column:
            walked = F.aggregate(F.sequence(F.lit(1), F.lit(50)), step(days), again)
            known = days.between(0, blocks * BLOCK_DAYS - 1)
            return F.when(known, _let(F.date_add(start, walked), written)).otherwise(value)

        return _let(F.datediff(F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-M-d"), start), replaced)

    return _let(F.regexp_extract_all(value, F.lit(token), F.lit(0)), moved)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; a value that fails its check is returned as it is."""
    local = F.substring_index(value, "@", 1)
    email = F.concat(_permute_text(local, key, "email"), F.lit("@"), F.substring_index(value, "@", -1))
    access_key = F.concat(F.lit("AKIA"), _permute_text(F.substring(value, 5, 16), key, "access_key"))
    social = _refill(value, _permute_text(_digits(value), key, "social"))
    whole = {kind: f"^(?:{pattern})$" for kind, pattern in PATTERNS.items()}
    return (
        F.when(value.rlike(whole["email"]), email)
        .when(value.rlike(whole["access_key"]), access_key)
        .when(value.rlike(whole["secret"]), _secret(value, key))
        .when(value.rlike(whole["address"]), _address(value, key))
        .when(value.rlike(whole["date"]), _date(value, key))
        .when(value.rlike(whole["social"]), social)
        .when(value.rlike(whole["card"]), _card(value, key))
        .otherwise(_phone(value, key))
    )


def pseudonymise(docs: DataFrame, key: str, count_column: str | None = None) -> DataFrame:
    """Replace personal values in ``text``; every other column and row stays as it is.

    A null text stays null. ``key`` decides the permutation and must be kept secret. With
    ``count_column``, that column is added: how many values of the text were replaced.
    """
    row = F.struct(*docs.columns).alias("row")
    found = F.regexp_extract_all("text", F.lit(ANY_VALUE), F.lit(0)).alias("found")
    replaced = F.transform("found", lambda value: pseudonym(value, key)).alias("replaced")
    known = docs.select(row, found).select("row", "found", replaced)
    text = F.col("row")["text"]
    joined = F.array_join(
        F.zip_with(
            F.split(text, ANY_VALUE, -1), "replaced", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))
        ),
        "",
    )
    columns = {c: F.col("row")[c] for c in docs.columns}
    columns["text"] = F.when(F.size("replaced") > 0, joined).otherwise(text)
    if count_column:
        changed = F.zip_with("found", "replaced", lambda a, b: (a != b).cast("int"))
        count = F.aggregate(changed, F.lit(0), lambda total, one: total + one)
        columns[count_column] = F.coalesce(count, F.lit(0))
    return known.select(*[column.alias(c) for c, column in columns.items()])
