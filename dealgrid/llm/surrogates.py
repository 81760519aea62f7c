"""Replacing personal data and secrets by keyed surrogates of the same type and form.

One pattern finds all entities of a text; the text is split at them and joined again around their
surrogates, all with Spark expressions. The same entity always gets the same surrogate under one key,
so references to it still agree across documents:

* numbers (phones, cards, social security numbers, addresses of computers) go through a keyed
  permutation of their digits, so different numbers never meet; separators and the first digit stay;
* mail addresses, account numbers, keys and passwords become keyed letters and digits;
* names after a title become names of the same gender and script, and so do the same names, whole or in
  part, where they stand without a title in the same text.

Before any text is changed, the distinct entities of the corpus are checked for shared surrogates;
if there are any, all are drawn again with longer ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealgrid.llm.common import ascii_lower, cut, let

MALE_TITLES = "Mr|Herr|Herrn|Monsieur|Señor|Sr|Г-н|Господин"
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Г-жа|Госпожа"
MALE_NAMES = "Adam Daniel David Leo Martin Oscar Paul Simon Thomas Victor Hugo Felix Robert Samuel Anton Max".split()
FEMALE_NAMES = "Anna Clara Diana Eva Helena Julia Laura Lea Maria Nina Nora Olga Paula Rosa Sara Vera".split()
# Letters that stand for the sixteen hexadecimal digits in made-up words, and the same sounds in Cyrillic.
CONSONANTS, VOWELS = "bdfghjklmnprstvz", "aeiouaeiouaeioua"
LATIN, CYRILLIC = "abdefghijklmnoprstuvzABDEFGHIJKLMNOPRSTUVZ", "абдефгхийклмнопрстувзАБДЕФГХИЙКЛМНОПРСТУВЗ"

# The name of a mailbox starts after another script than its own, or is all that stands before the @.
MAILBOX = r"(?:(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++|(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+)"
MAIL = MAILBOX + r"@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++"
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
COMPUTER = rf"(?<![\d.])(?:{OCTET}\.){{3}}{OCTET}(?!\.?\d)"
ACCOUNT = r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"
CARD = r"(?<![\d.+-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
PHONE = (
    r"(?<![\d+])\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)|"
    r"(?<![\d+])\+(?!1)\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)"
    r"|(?<![\d.-])(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
)
SECRET_NAME = r"(?i:password|passwd|pwd|token|secret|api[_-]?key|access[_-]?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?"
SECRET = SECRET_NAME + r"[^\s\"'<>;,]{6,}"
KEY = r"\b(?:AKIA[0-9A-Z]{16}|gh[opsu]_[A-Za-z0-9]{36,}|sk-[A-Za-z0-9_-]{20,})"
# Small words within names; articles that may also follow a name count only after another of them.
PARTICLES = r"(?:(?:(?:van|von|de)(?: (?:der|den|dem|la|las|los|und zu))?|du|del|della|di|dos|bin|ibn|al) )?+(?:[dl]['’](?=\p{Lu}))?+"
# What stands before the name itself and stays.
TITLE = rf"\b(?:{MALE_TITLES}|{FEMALE_TITLES})\.? (?:(?:Dr|Prof)\.? )*+{PARTICLES}"
# At least two letters; an s after an apostrophe is no part of the name.
NAME_WORD = r"\p{Lu}(?=['’-]?\p{L})[\p{L}\p{M}]*+(?:(?:-|['’](?!s(?!\p{L})))[\p{L}\p{M}]++)*+"
INITIALS = r"(?:\p{Lu}\.[ -]?)*+"
NAME = rf"{TITLE}{INITIALS}{NAME_WORD}(?: {PARTICLES}{INITIALS}{NAME_WORD})*+"
# Entities start a word; most words are ruled out by what an entity's first word must hold near its start.
START = r"(?<![A-Za-z])(?=\S{0,100}[0-9@=:]|[MHFSГ]|(?i:passw|pwd|token|secret|api|access))"
ENTITY = START + "(?:" + "|".join([SECRET, MAIL, COMPUTER, ACCOUNT, SOCIAL, PHONE, CARD, KEY, NAME]) + ")"
# What every entity contains; texts without it are not searched further.
HINT = rf"[0-9@=:]|\b(?=[MHFSГ])(?:{MALE_TITLES}|{FEMALE_TITLES})\.? "

KEY_CONF = "dealgrid.surrogates.key"


def _hex(key: str, value: Column, length: int) -> Column:
    """`length` keyed hexadecimal digits, 128 at most."""
    return F.substring(F.sha2(F.concat(F.lit(key + "\n"), value), 512), 1, length)


def _number(key: str, value: Column) -> Column:
    return F.conv(_hex(key, value.cast("string"), 12), 16, 10).cast("long")


def _permuted(key: str, left: Column, right: Column, left_size: Column, right_size: Column) -> Column:
    """A keyed permutation of pairs below the two sizes: each half in turn is shifted by a hash of the other."""

    def both_shifted(k: int):
        def shift(x: Column) -> Column:
            moved = F.pmod(x["l"] + _number(f"{key}{k}l", x["r"]), left_size)
            return let(moved, lambda m: F.struct(m.alias("l"), F.pmod(x["r"] + _number(f"{key}{k}r", m), right_size).alias("r")))

        return shift

    pair = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    for k in range(3):
        pair = let(pair, both_shifted(k))
    return pair


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _renumbered(key: str, found: Column) -> Column:
    """The number with all digits but the first permuted, in its own format."""

    def permute(rest: Column) -> Column:
        half = F.floor(F.char_length(rest) / 2).cast("int")
        other = F.char_length(rest) - half
        size = lambda n: F.pow(F.lit(10), n).cast("long")
        pair = _permuted(key, F.substring(rest, F.lit(1), half), F.substring(rest, half + 1, other), size(half), size(other))
        return let(pair, lambda p: F.concat(F.lpad(p["l"].cast("string"), half, F.lit("0")), F.lpad(p["r"].cast("string"), other, F.lit("0"))))

    def fill(new: Column) -> Column:
        place = lambda i: F.char_length(_digits(F.substring(found, F.lit(1), i + 1)))
        return F.array_join(
            F.transform(F.split(found, ""), lambda c, i: F.when(c.rlike(r"\d"), F.substring(new, place(i), F.lit(1))).otherwise(c)), ""
        )

    return let(_digits(found), lambda d: let(F.concat(F.substring(d, 1, 1), permute(F.substring(d, F.lit(2), F.char_length(d)))), fill))


def _readdressed(key: str, found: Column) -> Column:
    part = lambda i: F.element_at(F.split(found, r"\."), i).cast("long")
    pair = _permuted(key, part(1) * 256 + part(2), part(3) * 256 + part(4), F.lit(65_536), F.lit(65_536))
    return let(pair, lambda p: F.concat_ws(".", *[x.cast("string") for h in ("l", "r") for x in (F.floor(p[h] / 256), p[h] % 256)]))


def _renamed(key: str, found: Column, extra: int) -> Column:
    """Title as found, then a name of its gender in the script of the name; a surname for a single word."""
    title = F.regexp_extract(found, f"^({TITLE})", 1)
    name = F.regexp_replace(found, f"^{TITLE}", "")

    def made(code: Column) -> Column:
        first = F.conv(F.substring(code, 1, 1), 16, 10).cast("int") + 1
        given = F.when(title.rlike(rf"^(?:{FEMALE_TITLES})\b"), F.element_at(F.array(*map(F.lit, FEMALE_NAMES)), first)).otherwise(
            F.element_at(F.array(*map(F.lit, MALE_NAMES)), first)
        )
        sounds = [
            F.translate(F.substring(code, i, 1), "0123456789abcdef", CONSONANTS if i % 2 == 0 else VOWELS) for i in range(2, 18 + 2 * extra)
        ]
        surname = F.initcap(F.concat(*sounds))
        latin = F.when(name.contains(" "), F.concat(given, F.lit(" "), surname)).otherwise(surname)
        return F.when(name.rlike(r"\p{IsCyrillic}"), F.translate(latin, LATIN, CYRILLIC)).otherwise(latin)

    return F.concat(title, let(_hex(key, name, 64), made))


def _surrogate(key: str, found: Column, extra: int) -> Column:
    """The surrogate of one entity; `extra` lengthens those that are drawn from hashes."""
    letters = F.translate(_hex(key, ascii_lower(found), 16 + 2 * extra), "0123456789abcdef", CONSONANTS)
    value = F.regexp_replace(found, f"^{SECRET_NAME}", "")
    length = F.least(F.greatest(F.char_length(value), F.lit(16 + 2 * extra)), F.lit(128))
    secret = F.concat(F.regexp_extract(found, f"^({SECRET_NAME})", 1), F.substring(_hex(key, value, 128), F.lit(1), length))
    account = F.concat(F.substring(found, 1, 2), F.translate(_hex(key, F.replace(found, F.lit(" "), F.lit("")), 20 + 2 * extra), "abcdef", "012345"))
    whole = lambda pattern: found.rlike(f"^(?:{pattern})$")
    return (
        F.when(whole(SECRET), secret)
        .when(whole(MAIL), F.concat(letters, F.lit("@mail.example.com")))
        .when(whole(COMPUTER), _readdressed(key, found))
        .when(whole(NAME), _renamed(key, found, extra))
        .when(whole(ACCOUNT), account)
        .when(whole(KEY), F.concat(F.substring(found, 1, 3), _hex(key, found, 40)))
        .otherwise(_renumbered(key, found))
    )


def find_entities(text: Column) -> Column:
    """All personal data and secrets of a text in order, with repeats; none for a null text."""
    none = F.array().cast("array<string>")
    return F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))).otherwise(none)


def _identity(found: Column) -> Column:
    """What makes two spellings one entity, by the parts that its surrogate is drawn from.

    For a number its digits, for the address of a computer the values of its octets, for an account
    number its letters and digits, else the text itself.
    """
    octets = F.transform(F.split(found, r"\."), lambda octet: octet.cast("int").cast("string"))
    return (
        F.when(found.rlike(f"^{COMPUTER}$"), F.array_join(octets, "."))
        .when(found.rlike(r"^[\d +().-]+$"), _digits(found))
        .when(found.rlike(f"^{ACCOUNT}$"), F.replace(found, F.lit(" "), F.lit("")))
        .otherwise(ascii_lower(found))
    )


def _aliases(key: str, found: Column, extra: int) -> Column:
    """The name after a title and each of its words, with what replaces them."""

    def pairs(name: Column, new: Column) -> Column:
        part = lambda word, i: F.struct(
            word.alias("name"), F.when(i == 0, F.element_at(F.split(new, " "), 1)).otherwise(F.element_at(F.split(new, " "), -1)).alias("new")
        )
        words = F.filter(F.transform(F.split(name, " "), part), lambda pair: pair["name"].rlike(f"^(?:[dl]['’])?{NAME_WORD}$"))
        return F.concat(F.array(F.struct(name.alias("name"), new.alias("new"))), words)

    bare = lambda text: F.regexp_replace(text, f"^{TITLE}", "")
    return let(F.struct(bare(found).alias("name"), bare(_renamed(key, found, extra)).alias("new")), lambda x: pairs(x["name"], x["new"]))


def _names(key: str, found: Column, extra: int) -> Column:
    """`_aliases` of all names among the entities of a text; those of longer names first, which decide for their parts."""
    titled = F.array_distinct(F.filter(found, lambda x: x.rlike(f"^{NAME}$")))
    aliases = F.transform(titled, lambda x: _aliases(key, x, extra))
    return F.flatten(F.concat(F.filter(aliases, lambda x: F.size(x) > 2), F.filter(aliases, lambda x: F.size(x) <= 2)))


def _new_name(names: Column, name: Column) -> Column:
    return F.filter(names, lambda pair: pair["name"] == name)[0]["new"]


def _rejoined(between: Column, new: Column) -> Column:
    """The pieces of a split text around what replaces the separators."""
    return F.array_join(F.zip_with(between, new, lambda text, x: F.concat(text, F.coalesce(x, F.lit("")))), "")


def _without_names(text: Column, names: Column, pattern: Column) -> Column:
    """`text` with the names that stand in it without a title replaced."""
    return _rejoined(F.split(text, pattern), F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda name: _new_name(names, name)))


def _name_pattern(names: Column) -> Column:
    """What finds any of the names as whole words, the longest first; the s of a genitive may follow."""
    longest = F.array_sort(F.transform(names, lambda pair: F.struct(-F.char_length(pair["name"]), pair["name"].alias("name"))))
    quoted = F.transform(F.array_distinct(longest), lambda x: F.concat(F.lit(r"\Q"), x["name"], F.lit(r"\E")))
    return F.concat(F.lit(r"(?<![\p{L}\p{N}])(?=\p{Lu}|[dl]['’])(?:"), F.array_join(quoted, "|"), F.lit(r")(?=s?(?![\p{L}\p{N}]))"))


def _collide(entities: DataFrame, key: str, extra: int) -> bool:
    drawn = entities.select(_identity(F.col("found")).alias("entity"), _identity(_surrogate(key, F.col("found"), extra)).alias("surrogate"))
    shared = drawn.distinct().groupBy("surrogate").count().where("count > 1")
    return not shared.isEmpty()


def replace_entities(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """`docs` with surrogates in place of all entities in its text column; a null text stays null."""
    entities = cut(docs.select(F.explode(find_entities(F.col(text_col))).alias("found")).distinct())
    extra = 0
    while _collide(entities, key, extra):
        extra += 1

    between = F.split(F.col(text_col), ENTITY)

    def with_names(found: Column, names: Column) -> Column:
        def new(x: Column) -> Column:
            title = F.regexp_extract(x, f"^({TITLE})", 1)
            return F.when(x.rlike(f"^{NAME}$"), F.concat(title, _new_name(names, F.substring(x, F.char_length(title) + 1, F.char_length(x)))))

        surrogates = F.transform(found, lambda x: F.coalesce(new(x), _surrogate(key, x, extra)))
        return let(_name_pattern(names), lambda pattern: _rejoined(F.transform(between, lambda text: _without_names(text, names, pattern)), surrogates))

    def rebuild(found: Column) -> Column:
        plain = _rejoined(between, F.transform(found, lambda x: _surrogate(key, x, extra)))
        named = F.exists(found, lambda x: x.rlike(f"^{NAME}$"))
        return (
            F.when(F.size(found) == 0, F.col(text_col))
            .when(named, let(_names(key, found, extra), lambda names: with_names(found, names)))
            .otherwise(plain)
        )

    return docs.withColumn(text_col, let(find_entities(F.col(text_col)), rebuild))
