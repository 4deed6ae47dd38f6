"""Pseudonyms for personal data that keep its format, in Spark SQL expressions alone.

Each value is permuted by a keyed Feistel network over its own format: a valid
card number becomes another valid card number, a date another date, a phone
number one with the same punctuation. The same value gets the same pseudonym in
every document, so links between documents stay, and whoever has the key can
undo it. The key is part of the query plan: keep plans and event logs as safe as
the key.

Found are e-mail addresses, access keys and passwords, dates, IPv4 addresses,
payment card numbers with a valid check digit, phone numbers, and 3-2-4 digit
national ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
SECRET = r"""\bAKIA[0-9A-Z]{16}\b|(?<=\b(?:token|secret|password|passwd|api_key)\s{0,2}[=:]\s{0,2}["']?)[A-Za-z0-9]{12,128}\b"""
DATE = r"(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?![\d/-]|\.\d)"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)"
CARD = r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-])"
PHONE = r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|(?<![\d+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)"
#: Numbers of 3, 3 and 4 digits without brackets or a plus, unless they are part of a longer number or version.
PLAIN_PHONE = r"(?<!\d)(?<!\d[.-])(?:1[.-])?(?:\d{3}-\d{3}-|\d{3}\.\d{3}\.|[2-9]\d\d [2-9]\d\d )\d{4}(?!\d|[.-]\d)"
NATIONAL_ID = r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])"
KINDS = {"email": EMAIL, "secret": SECRET, "date": DATE, "address": ADDRESS, "phone": f"{PHONE}|{PLAIN_PHONE}", "national_id": NATIONAL_ID, "card": CARD}
ANY = "|".join(KINDS.values())

#: Dates are permuted within the 36,525 days from 1901 on or the 36,525 days after those.
_FIRST_DAY, _DAYS, _RADIX = "1901-01-01", 36_525, 487


def _noise(key: str, place: Column, other: Column) -> Column:
    """64 hexadecimal digits that depend on the key, the round and the other half."""
    return F.sha2(F.concat_ws("|", F.lit(key), place.cast("string"), F.sha2(F.concat_ws("|", F.lit(key), other.cast("string")), 256)), 256)


def _number(noise: Column) -> Column:
    return F.conv(F.substring(noise, 1, 12), 16, 10).cast("long")


def _feistel(left: Column, right: Column, change) -> Column:
    """Both halves after all rounds; ``change(half, other, round, is_left)`` must be reversible for a given ``other``."""
    def step(state: Column, k: Column) -> Column:
        a, b = state["a"], state["b"]
        return (F.when(k % 2 == 0, F.struct(change(a, b, k, True).alias("a"), b.alias("b")))
                .otherwise(F.struct(a.alias("a"), change(b, a, k, False).alias("b"))))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), F.struct(left.alias("a"), right.alias("b")), step)


def permuted_characters(value: Column, key: str) -> Column:
    """``value`` with digits for digits, small letters for small letters and capitals for capitals; all else stays."""
    def moved(half: Column, other: Column, k: Column, _: bool) -> Column:
        noise = _noise(key, k, other)

        def one(c: Column, i: Column) -> Column:
            by, code = F.conv(F.substr(noise, i % 31 * 2 + 1, F.lit(3)), 16, 10).cast("int"), F.ascii(c)
            turned = lambda low, n: F.char(F.pmod(code - low + by, F.lit(n)) + low)
            return (F.when(c.between("0", "9"), turned(48, 10)).when(c.between("a", "z"), turned(97, 26))
                    .when(c.between("A", "Z"), turned(65, 26)).otherwise(c))
        return F.array_join(F.transform(F.split(half, ""), one), "")

    middle = F.floor(F.length(value) / 2).cast("int")
    done = _feistel(F.substr(value, F.lit(1), middle), F.substr(value, middle + 1), moved)
    return F.concat(done["a"], done["b"])


def _check_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum of a digit string; counted from its end, every second digit doubles, from position ``doubled`` on."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == doubled, F.floor(c.cast("int") * 2 / 10) + c.cast("int") * 2 % 10).otherwise(c.cast("int")).cast("int"))
    return F.aggregate(values, F.lit(0), lambda total, x: total + F.coalesce(x, F.lit(0)))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _card(value: Column, key: str) -> Column:
    body = permuted_characters(F.substr(value, F.lit(1), F.length(value) - 1), key)
    return F.concat(body, F.pmod(-_check_sum(_digits(body), 0), F.lit(10)).cast("string"))


def _address(value: Column, key: str) -> Column:
    part = F.split(value, r"\.")
    half = lambda k: part[k].cast("long") * 256 + part[k + 1].cast("long")
    done = _feistel(half(0), half(2), lambda x, other, k, _: F.pmod(x + _number(_noise(key, k, other)), F.lit(65_536)))
    return F.concat_ws(".", *(x.cast("string") for h in ("a", "b") for x in (F.floor(done[h] / 256), done[h] % 256)))


def _date(value: Column, key: str) -> Column:
    """Null for what isn't a date of the 200 years from 1901 on."""
    part = lambda y, m, d: F.concat_ws("-", F.substring(value, y, 4), F.substring(value, m, 2), F.substring(value, d, 2))
    day = F.datediff(F.when(value.contains("-"), value).when(value.contains("."), part(7, 4, 1)).otherwise(part(7, 1, 4)).try_cast("date"), F.lit(_FIRST_DAY).cast("date")).cast("long")
    inside = F.pmod(day, F.lit(_DAYS))
    done = _feistel(F.floor(inside / _RADIX), inside % _RADIX, lambda x, other, k, left: F.pmod(x + _number(_noise(key, k, other)), F.lit(_DAYS // _RADIX if left else _RADIX)))
    moved = F.date_add(F.lit(_FIRST_DAY).cast("date"), (day - inside + done["a"] * _RADIX + done["b"]).cast("int"))
    text = lambda pattern: F.date_format(moved, pattern)
    return F.when(day.between(0, 2 * _DAYS - 1), F.when(value.contains("-"), text("yyyy-MM-dd")).when(value.contains("."), text("dd.MM.yyyy")).otherwise(text("MM/dd/yyyy")))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value, or the value itself if it isn't valid after all."""
    name = F.substring_index(value, "@", 1)
    whole = lambda kind: value.rlike(f"^(?:{KINDS[kind]})$")
    valid_card = whole("card") & (_check_sum(_digits(value), 1) % 10 == 0)
    return (F.when(value.contains("@"), F.concat(permuted_characters(name, key), F.substr(value, F.length(name) + 1)))
            .when(whole("date"), F.coalesce(_date(value, key), value))
            .when(whole("address"), _address(value, key))
            .when(whole("phone") | whole("national_id"), permuted_characters(value, key))
            .when(whole("card"), F.when(valid_card, _card(value, key)).otherwise(value))
            .otherwise(permuted_characters(value, key)))


def pseudonymize(docs: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """``docs`` with all found personal data in ``text`` replaced, and the number of replacements in ``count``.

    Texts without any, null and empty ones included, stay exactly as they are.
    """
    found = F.regexp_extract_all(F.col(text), F.lit(ANY), F.lit(0))
    changed = F.transform(found, lambda value: pseudonym(value, key))
    pieces = F.split(F.col(text), ANY, -1)
    may = F.coalesce(F.col(text).rlike("[0-9@=:]|AKIA"), F.lit(False))
    swapped = F.array_join(F.zip_with(pieces, changed, lambda piece, new: F.concat(piece, F.coalesce(new, F.lit("")))), "")
    new = F.when(may, swapped).otherwise(F.col(text)).alias(text)
    columns = [new if c == text else F.col(f"`{c}`") for c in docs.columns if c != count]
    if count is not None:
        differs = F.zip_with(found, changed, lambda a, b: a != b)
        columns.append(F.when(may, F.size(F.filter(differs, lambda x: x))).otherwise(0).alias(count))
    return docs.select(*columns)
