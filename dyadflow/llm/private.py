"""Replaces personal data by keyed surrogates of the same type and format.

A keyed permutation of the digits or letters of each entity gives its surrogate,
so equal entities get equal surrogates everywhere and different ones stay distinct
without a shared table. Characters stay in their own script. A value that would stand
for itself is permuted by another key, unless its text already uses that surrogate.

A person is found by a title, by words such as "my name is", or by a common given
name before another capitalised word. All words of the name are then replaced
wherever the text repeats them. Only given names follow the gender; a surname has the
same surrogate after every title.

Null texts stay null. Repeated rows are replaced alike, other columns are dropped, and an
empty table gives an empty result."""

from __future__ import annotations

import hashlib
import hmac
import re
import secrets
import unicodedata
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dyadflow.session import ship_package

ENTITIES = re.compile(
    r"(?P<email>(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+)|(?P<secret>\bAKIA[0-9A-Z]{16}\b|\b[0-9a-f]{32,64}\b)"
    r"|(?P<ip>\b\d{1,3}(?:\.\d{1,3}){3}\b)|(?P<card>\b(?:\d[ -]?){13,18}\d\b)"
    r"|(?P<ssn>\b\d{3}-\d{2}-\d{4}\b)|(?P<phone>(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\b\d{3})[ .-]?\d{3}[ .-]?\d{4}\b)")
# Given names that surrogates of men's and women's names begin with.
NAMES = {"m": "Adam Daniel David Felix Jonas Lucas Martin Oscar Paul Simon".split(),
         "f": "Alice Anna Clara Emma Julia Laura Maria Nina Sara Sofia".split()}
# Common given names that are rarely anything else; they mark a person without a title.
GIVEN = {"m": NAMES["m"] + """Alejandro Alexander Andreas Andrew Anthony Antoine Antonio Benjamin Bernd Brian Carlos Charles Christian Christopher
              Claude Dieter Donald Edward Eric Fernando Francisco François Frank Fritz George Günther Hans Heinrich Henri Henry Ivan Jacques James
              Javier Jean Jeff Jens Joe John Jorge José Joseph Joshua Juan Jürgen Karl Kenneth Kevin Klaus Laurent Louis Luis Manuel Markus Matthew
              Michael Michel Miguel Nicolas Olivier Pablo Pedro Peter Philippe Pierre Rafael Ralf Richard Robert Ronald Ryan Stefan Stephen Steven
              Sven Thomas Timothy Uwe Walter Werner William Wolfgang""".split(),
         "f": NAMES["f"] + """Amanda Amy Ana Andrea Angela Anne Barbara Birgit Brigitte Camille Carmen Caroline Catherine Céline Claudia Cristina
              Deborah Donna Elena Elizabeth Emily Françoise Gisela Heike Helen Ingrid Isabel Isabelle Jane Jennifer Jessica Karen Katharina Kathleen
              Katrin Kimberly Linda Lisa Lucía Margaret Marie Marta Mary Michelle Monika Nancy Nathalie Nicole Olga Pamela Patricia Petra Pilar Rachel
              Rebecca Renate Rosa Ruth Sabine Sandra Sarah Sharon Sophie Stephanie Susan Susanne Sylvie Teresa Ursula""".split()}
TITLES = {"m": "Mr Mister Sir Herr Herrn Señor señor Sr Don Monsieur monsieur".split(),
          "f": "Mrs Ms Miss Frau Fräulein Señora señora Señorita señorita Sra Srta Doña Madame madame Mademoiselle mademoiselle Mme Mlle".split(),
          "": "Dr Doktor Doctor Prof Professor".split()}
GENDER = {word: g for table in (GIVEN, TITLES) for g, found in table.items() for word in found}

_UPPER = "".join(c for c in map(chr, range(0x10000)) if c.isupper())
_LOWER = "".join(c for c in map(chr, range(0x10000)) if c.islower())
_WORD = rf"[{_UPPER}][^\W\d_]+(?:['’-][{_UPPER}][^\W\d_]*)*|[{_UPPER}]['’][{_UPPER}][^\W\d_]+"
_MORE = rf"(?:[^\S\n]+(?:(?:von|van|der|den|de|del|della|di|da|dos|du|la|le|zu|zur|bin|y)[^\S\n]+)*(?:[{_UPPER}]\.|{_WORD}))"
# A script without capitals does not show where a name ends, so its first word counts.
TITLED = re.compile(
    rf"(?<![\w.])(?P<title>(?:(?:{'|'.join(w for t in TITLES.values() for w in t)})\b\.?\s+|M\.\s+)+"
    rf"|(?:[Mm]y name is|[Ii]ch heiße|[Mm]ein Name ist|[Jj]e m['’]appelle|[Mm]e llamo|[Mm]i nombre es)\s+)"
    rf"(?P<name>(?:(?:[{_UPPER}]\.\s*)*(?:{_WORD})|[^\W\d_{_UPPER}{_LOWER}]+){_MORE}{{0,4}})")
CAPITALISED = re.compile(rf"(?:{_WORD}){_MORE}+")
WORD = re.compile(rf"{_WORD}|(?<!\w)[^\W\d_{_UPPER}{_LOWER}]+")

ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "àáâãäåçèéêëìíîïñòóôõöùúûüý", "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝ",
             "абвгдежзийклмнопрстуфхцчшщъыьэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ", "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ")
RETRIES = 50
KEY_SETTING = "spark.dyadflow.surrogate.key"
# Second-level names that belong to a country's public ending, as in co.uk.
PUBLIC = frozenset("ac co com edu gov net org".split())


@lru_cache(maxsize=4096)
def _alphabet(c: str) -> str:
    """The characters that may stand for ``c``: same script, same case, digits for digits."""
    for s in ALPHABETS:
        if c in s:
            return s
    if not c.isalnum():
        return ""
    def kind(x):
        return unicodedata.category(x), unicodedata.name(x, "").split(" ")[0]
    block = map(chr, range(ord(c) & ~127, (ord(c) | 127) + 1))
    return "".join(x for x in block if x.isalnum() and kind(x) == kind(c) and not any(x in s for s in ALPHABETS))


def _permute(value: str, key: bytes, of=_alphabet) -> str:
    """A format-keeping Feistel-like permutation: two halves shift each other."""
    at = [(i, s) for i, c in enumerate(value) if (s := of(c))]
    chars, half = list(value), len(at) // 2
    if len(at) == 1 and len(at[0][1]) > 1:
        # Without a second half there is only one shift, which must not be zero.
        i, s = at[0]
        chars[i] = s[(s.index(chars[i]) + 1 + hmac.new(key, s.encode(), hashlib.sha256).digest()[0] % (len(s) - 1)) % len(s)]
        return "".join(chars)
    for turn in range(4):
        own, other = (at[:half], at[half:]) if turn % 2 else (at[half:], at[:half])
        pad = hmac.new(key + bytes([turn]), "".join(chars[i] for i, _ in other).encode(), hashlib.sha512).digest()
        for n, (i, s) in enumerate(own):
            chars[i] = s[(s.index(chars[i]) + pad[n % 64]) % len(s)]
    return "".join(chars)


def surrogate(kind: str, value: str, key: bytes) -> str:
    key += kind.encode()
    if kind == "email":
        user, host = value.rsplit("@", 1)
        labels = host.split(".")
        own = max(1, len(labels) - (2 if len(labels[-1]) == 2 and labels[-2] in PUBLIC else 1))
        return f"{_permute(user, key)}@{'.'.join([_permute(x, key) for x in labels[:own]] + labels[own:])}"
    if kind == "ip":
        n = int.from_bytes(bytes(int(x) % 256 for x in value.split(".")), "big")
        for turn in range(4):
            left, right = n >> 16, n & 0xFFFF
            pad = hmac.new(key + bytes([turn]), right.to_bytes(2, "big"), hashlib.sha256).digest()
            n = right << 16 | left ^ int.from_bytes(pad[:2], "big")
        return ".".join(map(str, n.to_bytes(4, "big")))
    if kind == "secret":
        return "AKIA" + _permute(value[4:], key) if value.startswith("AKIA") else _permute(value, key, lambda c: "0123456789abcdef")
    return _permute(value, key, lambda c: _alphabet(c) if c.isdigit() else "")


def _name(word: str, gender: str, key: bytes) -> str:
    """The surrogate of one word of a name."""
    key += b"name"
    if word[0] > "\u024f":
        return _permute(word, key)
    pool = NAMES.get(gender) or NAMES["m"] + NAMES["f"]
    n = int.from_bytes(hmac.new(key, word.encode(), hashlib.sha256).digest()[:4], "big")
    # The permuted rest of the name keeps different people distinct.
    return pool[n % len(pool)] + _permute(word.lower(), key)


def _unused(make, value: str, key: bytes, used: dict[str, str]) -> str:
    """The surrogate of ``value``; ``used`` holds what the text's surrogates stand for."""
    for turn in range(RETRIES):
        new = make(value, key + b"again" * turn)
        if new != value and used.setdefault(new, value) == value:
            return new
    # Nothing to permute, or too few values: a digest is new for certain.
    code = hmac.new(key, value.encode(), hashlib.sha256).hexdigest()
    return f"{code[:12]}@{code[12:24]}.example" if "@" in value else code[:24]


def _people(text: str, key: bytes, used: dict[str, str]) -> dict[str, str]:
    """A surrogate for every word of every name in the text."""
    found = {}

    def add(name, gender):
        words = WORD.findall(name)
        for i, word in enumerate(words):
            if word not in found and word not in TITLES[""]:
                given = gender if i == 0 < len(words) - 1 else GENDER.get(word, "")
                found[word] = _unused(lambda w, k: _name(w, given, k), word, key, used)
                found.setdefault(word.upper(), found[word].upper())

    for m in TITLED.finditer(text):
        genders = [GENDER.get(t.rstrip("."), "m" if t == "M." else "") for t in m["title"].split()]
        add(m["name"], next(filter(None, genders), GENDER.get(m["name"].split()[0], "")))
    for m in CAPITALISED.finditer(text):
        parts = m[0].split()
        at = next((i for i, w in enumerate(parts[:-1]) if GENDER.get(w) and w in GIVEN[GENDER[w]]), None)
        if at is not None:
            add(" ".join(parts[at:]), GENDER[parts[at]])
    return found


def replace_private(text: str | None, key: bytes) -> tuple[str | None, int]:
    """The text with surrogates, and the number of entities replaced."""
    if not text:
        return text, 0
    count, used = 0, {}
    people = _people(text, key, used)

    def swap(m):
        nonlocal count
        count += 1
        return _unused(lambda v, k: surrogate(m.lastgroup, v, k), m[0], key, used)

    def rename(m):
        nonlocal count
        count += 1
        return re.sub(one, lambda w: people.get(w[0]) or _permute(w[0], key), m[0])

    if not people:
        return ENTITIES.sub(swap, text), count
    # Longest first, with the ending of a possessive or plural left as it is.
    known = rf"(?<!\w)(?:{'|'.join(map(re.escape, sorted(people, key=len, reverse=True)))})(?=[sS]?(?!\w))"
    initial = rf"(?<!\w)[{_UPPER}](?=\.)"
    one, done, last = f"{known}|{initial}", [], 0
    names = re.compile(rf"(?:{initial}\.[^\S\n]*)*{known}(?:[^\S\n]+(?:{initial}\.[^\S\n]*)*{known})*")
    # Names are replaced between the other entities, never inside their surrogates.
    for m in ENTITIES.finditer(text):
        done += [names.sub(rename, text[last:m.start()]), swap(m)]
        last = m.end()
    return "".join(done) + names.sub(rename, text[last:]), count


def replace_in_documents(docs: DataFrame, key: bytes) -> DataFrame:
    """doc_id, text and n_entities of every row."""
    ship_package(docs.sparkSession)

    def run(batches):
        for b in batches:
            done = [replace_private(t, key) for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array([t for t, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())],
                                             ["doc_id", "text", "n_entities"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, text string, n_entities long")


def private_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced.

    The secret key comes from the setting ``spark.dyadflow.surrogate.key``. Without it a random
    one is drawn, and surrogates agree only within this run."""
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    return replace_in_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), key.encode())
