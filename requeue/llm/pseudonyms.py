"""Format-preserving pseudonyms for personal data in texts.

Each number or date that proves valid is replaced by another one of its format, through a
permutation that the key selects.  So a value gets the same pseudonym in every document,
different values of a format get different ones, and whoever holds the key can undo it.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import secrets
import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from requeue.llm.tables import table

# The session setting that holds the key, at most 64 bytes; the same key gives the same pseudonyms.
KEY_SETTING = "spark.requeue.pseudonymKey"
ROUNDS = 8
FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
DAYS = datetime.date(2100, 1, 1).toordinal() - FIRST_DAY
# Address parts with fewer forms than this are permuted together with the host's name.
FEW_FORMS = 10_000

EMAIL = r"(?<![\w%+-])(?<![\w%+-]\.)[\w%+-]++(?:\.[\w%+-]++)*+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"
IBAN = r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
DATE = r"(?<![\w.])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?:(?!\w)|(?=[Tt][0-9]{2}))"
ADDRESS = r"(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\w|\.[0-9])"
CARD = r"(?<!\w)[0-9](?:[ -]?[0-9]){12,18}(?!\w)"
# A phone number shows by its country code, its leading 0, or the grouping of North America.
PHONE = (
    r"(?<!\w)(?:(?:\+|\(?0)[0-9](?:[ .()/-]{0,2}[0-9]){6,16}|(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[2-9][0-9]{2}[.-][0-9]{4})(?!\w)"
)
# Country codes of two digits; apart from 1 and 7, all others have three.
COUNTRY_CODES = """
20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66
81 82 84 86 90 91 92 93 94 95 98
""".split()


def permuted(value: int, size: int, key: bytes, kind: str) -> int:
    """The place of ``value`` in a keyed permutation of range(size).

    A Feistel network permutes the numbers of an even count of bits; a result beyond the
    range is permuted again until it falls inside.
    """
    half = max(1, (max(1, size - 1).bit_length() + 1) // 2)
    mask, width = (1 << half) - 1, (half + 7) // 8
    while True:
        left, right = value >> half, value & mask
        for turn in range(ROUNDS):
            text = f"{kind}:{size}:{turn}:".encode() + right.to_bytes(width, "little")
            digest = hashlib.blake2b(text, key=key, digest_size=min(64, max(8, width))).digest()
            left, right = right, left ^ (int.from_bytes(digest, "little") & mask)
        value = left << half | right
        if value < size:
            return value


def luhn_digit(digits: str) -> str:
    """The check digit that makes these digits a valid card number."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _refill(text: str, digits: str) -> str:
    """The text with its digits replaced in turn."""
    fresh = iter(digits)
    return "".join(next(fresh) if c in string.digits else c for c in text)


def _characters(text: str, key: bytes, kind: str) -> str:
    """ASCII letters and digits permuted together, each within its own class."""
    classes = [next((c for c in (string.digits, string.ascii_lowercase, string.ascii_uppercase) if x in c), x) for x in text]
    value, size = 0, 1
    for x, alphabet in zip(text, classes, strict=True):
        value, size = value * len(alphabet) + alphabet.index(x), size * len(alphabet)
    value, out = permuted(value, size, key, kind), []
    for alphabet in reversed(classes):
        value, place = divmod(value, len(alphabet))
        out.append(alphabet[place])
    return "".join(reversed(out))


def _forms(text: str) -> int:
    size = 1
    for x in text:
        size *= 10 if x in string.digits else 26 if x in string.ascii_letters else 1
    return size


def _email(text: str, key: bytes) -> str:
    name, at, host = text.partition("@")
    if _forms(name) >= FEW_FORMS:
        return _characters(name, key, "email") + at + host
    known, dot, top = text.rpartition(".")
    return _characters(known, key, "email") + dot + top


def _iban(text: str, key: bytes) -> str | None:
    plain = text.replace(" ", "")
    number = lambda x: int("".join(str(int(c, 36)) for c in x))
    if number(plain[4:] + plain[:4]) % 97 != 1:
        return None
    account = _characters(plain[4:], key, "iban" + plain[:2])
    fresh = iter(plain[:2] + f"{98 - number(account + plain[:2] + '00') % 97:02d}" + account)
    return "".join(c if c == " " else next(fresh) for c in text)


def _date(text: str, key: bytes) -> str | None:
    parts = re.split(r"(\D)", text)
    year, month, day = (0, 2, 4) if len(parts[0]) == 4 else (4, 2, 0)
    if int(parts[month]) > 12:  # written month first
        month, day = day, month
    try:
        place = datetime.date(*(int(parts[i]) for i in (year, month, day))).toordinal() - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= place < DAYS:
        return None
    fresh = datetime.date.fromordinal(FIRST_DAY + permuted(place, DAYS, key, "date"))
    for i, number in ((year, fresh.year), (month, fresh.month), (day, fresh.day)):
        parts[i] = f"{number:0{len(parts[i])}d}"
    return "".join(parts)


def _ip(text: str, key: bytes) -> str | None:
    parts = [int(part) for part in text.split(".")]
    if max(parts) > 255:
        return None
    value = permuted(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip")
    return ".".join(map(str, value.to_bytes(4, "big")))


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if luhn_digit(digits[:-1]) != digits[-1]:
        return None
    body = f"{permuted(int(digits[:-1]), 10 ** (len(digits) - 1), key, 'card'):0{len(digits) - 1}d}"
    return _refill(text, body + luhn_digit(body))


def _phone(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    abroad = "+" if text[0] == "+" else "00" if digits.startswith("00") else None
    if abroad:
        digits = digits.removeprefix("00") if abroad == "00" else digits
        code = next((c for c in (digits[:1], digits[:2]) if c in ("1", "7") or c in COUNTRY_CODES), digits[:3])
        valid = len(digits) == 11 if code in ("1", "7") else 8 <= len(digits) <= 15 and code[0] != "0"
        start = ("00" if abroad == "00" else "") + code
    elif digits[0] == "0":
        code, start, valid = "0", "0", 9 <= len(digits) <= 12 and not text.isdigit()
    else:
        code, start, valid = "1", "", True
    if not valid:
        return None
    # However a number is written, the digits after its country code decide about its pseudonym.
    rest = re.sub(r"\D", "", text)[len(start) :]
    return _refill(text, start + f"{permuted(int(rest), 10 ** len(rest), key, 'phone' + code):0{len(rest)}d}")


KINDS: dict[str, tuple[str, Callable[[str, bytes], str | None]]] = {
    "email": (EMAIL, _email), "iban": (IBAN, _iban), "date": (DATE, _date),
    "ip": (ADDRESS, _ip), "card": (CARD, _card), "phone": (PHONE, _phone),
}
_ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, (pattern, _) in KINDS.items()))
_EACH = {kind: re.compile(pattern) for kind, (pattern, _) in KINDS.items()}
# Kinds that show by more than digits.
_MARKED = re.compile("|".join(f"(?P<{kind}>{KINDS[kind][0]})" for kind in ("email", "iban", "date", "ip")))
_GROUP = re.compile(r"\W*\w+")
# Every pattern needs one of these; most lines have none.
_HINT = re.compile("[0-9@]")


def _ends(kind: str, text: str) -> list[int]:
    """Lengths to try for a value of this kind that begins the text, as more digits may follow it.

    The longest comes first, but 16 digits before that for cards, as most have them.  Phone
    numbers have no check digit, so only a leading ``+`` or 0 tells one from the digits after it.
    """
    ends = [len(text)]
    if kind in ("iban", "card") or kind == "phone" and text.lstrip("(")[0] in "+0":
        ends += [gap.start() for gap in re.finditer("[ .-]", text)][::-1]
    if kind == "card":
        ends.sort(key=lambda end: len(re.sub(r"\D", "", text[:end])) != 16)
    return ends


def _alone(line: str, start: int, end: int, key: bytes) -> str:
    """The digits from start to end, without a valid date, address or the like that begins among them."""
    for gap in re.finditer("[ .-]", line[start:end]):
        other = _MARKED.match(line, start + gap.end())
        if other and KINDS[other.lastgroup][1](other[0], key):
            return line[start : start + gap.start()]
    return line[start:end]


def _value(line: str, match: re.Match, inside: bool, key: bytes) -> tuple[int, str, str | None]:
    """End, kind and pseudonym of the first valid value that begins where the match does.

    Without one, the pseudonym is None and the end that of the likeliest value.  ``inside`` an
    invalid value no phone number begins.
    """
    start, likeliest, kinds = match.start(), None, list(KINDS)
    for kind in kinds[kinds.index(match.lastgroup) :]:
        found = _EACH[kind].match(line, start)
        if found is None or inside and kind == "phone":
            continue
        text = _alone(line, start, found.end(), key) if kind in ("card", "phone") else found[0]
        for end in _ends(kind, text):
            likeliest = likeliest or start + end
            if _EACH[kind].fullmatch(line, start, start + end) and (fresh := KINDS[kind][1](text[:end], key)):
                return start + end, kind, fresh
    return likeliest or start, match.lastgroup, None


def _replaced(line: str, key: bytes, kinds: list[str]) -> str:
    """The line with its valid values replaced; their kinds are added to ``kinds``."""
    parts, done, place, invalid = [], 0, 0, 0
    while match := _ANY.search(line, place):
        start = match.start()
        end, kind, fresh = _value(line, match, start < invalid, key)
        if fresh is None:
            # A valid value may still begin at a later group of digits.
            invalid = invalid if start < invalid else end
            place = _GROUP.match(line, start).end()
            continue
        parts += [line[done:start], fresh]
        kinds.append(kind)
        done = place = end
    return "".join(parts) + line[done:]


def pseudonymised(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with its valid personal values replaced, and the kinds of those in order."""
    kinds: list[str] = []
    lines = text.split("\n")
    for i, line in enumerate(lines):
        if _HINT.search(line):
            lines[i] = _replaced(line, key, kinds)
    return "\n".join(lines), kinds


def pseudonyms(text: Column, key: bytes) -> Column:
    """struct(text, kinds) for a text column; a null text stays null and has no kinds."""

    @arrow_udf("struct<text:string,kinds:array<string>>")
    def replace(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [(None, []) if (x := value.as_py()) is None else pseudonymised(x, key) for value in batch]
            columns = [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.list_(pa.string()))]
            yield pa.StructArray.from_arrays(columns, names=["text", "kinds"])

    return replace(text)


def session_key(spark: SparkSession) -> bytes:
    """The key that the session names in ``KEY_SETTING``, or a new one that nobody keeps."""
    return spark.conf.get(KEY_SETTING, "").encode() or secrets.token_bytes(32)


def pseudonymised_documents(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """Every document's text with personal values replaced, and how many there were."""
    found = pseudonyms(F.col("text"), key or session_key(spark)).alias("found")
    docs = table(spark, tables_dir, "documents").select("doc_id", found)
    return docs.select("doc_id", "found.text", F.size("found.kinds").alias("n_replaced"), "found.kinds")
