"""Replace personal data by keyed surrogates of the same type and format.

Mail addresses, phone numbers, card numbers, network addresses, secrets and names after a
title are found by pattern. Each distinct entity gets one surrogate, drawn by a keyed hash, so
it is the same wherever the entity occurs, and unreadable without the key. Digits stay digits,
letters keep their case, card numbers keep a valid check digit, and a name is replaced by one
of the same gender and script. Given names and surnames have surrogates of their own, and a name
found after a title is replaced wherever else it stands in that document. Surrogates that collide are drawn again until all are distinct,
and become longer after a few draws, so that a short shape cannot run out of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialake.session import ensure_checkpoint_dir

# Given names by gender and script, from which name surrogates are put together.
NAMES = {
    "male_latin": "Adam Anton Bruno Carlos David Emil Felix Hugo Ivan Jakob Karl Leon Luis Marco Martin Oscar Pablo Paul Simon Victor".split(),
    "female_latin": "Alice Anna Carla Clara Diana Elena Emma Helena Ines Julia Laura Lea Lucia Maria Marta Nina Paula Rosa Sofia Vera".split(),
    "male_cyrillic": "Антон Борис Виктор Денис Егор Иван Кирилл Максим Олег Павел".split(),
    "female_cyrillic": "Анна Вера Дарья Елена Инна Мария Нина Ольга Полина София".split(),
}
SURNAMES = {
    "latin": "Albers Bergman Calder Dorran Ellison Farkas Gerber Holman Jansen Keller Lindner Moreno Norden Ortega Pascal Renner Sander Tanner Valdez Weller".split(),
    "cyrillic": "Белов Волков Громов Зотов Котов Лебедев Морозов Орлов Соколов Титов".split(),
}
# Titles before a name, by gender.
MALE = "Mr|Herr|Monsieur|Señor|Sr|господин"
FEMALE = "Mrs|Ms|Miss|Frau|Madame|Señora|Sra|госпожа"

# Types in the order in which they are tried, and the text that each covers.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "secret": r"AKIA[A-Z0-9]{16}|(?<=password=)[^ \t\n\"']+|(?<=token = \")[^\"\n]+|(?<=token=)[^ \t\n\"']+",
    "phone": r"\+[0-9]{1,3}[ -]?\(?[0-9]{2,4}\)?(?:[ -]?[0-9]{2,4}){2,4}(?![0-9])|\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?![0-9])|(?<![0-9-])[0-9]{3}-[0-9]{2,3}-[0-9]{4}(?![0-9-])",
    "address": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![0-9])",
}
# Country code of a phone number: what stands before a gap, or as many digits as the numbering plan gives it.
_COUNTRY = r"^\+(?:[0-9]{1,3}(?![0-9])|1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
# One word of a name, also McDonald, O'Brien or Smith-Jones.
_NAME = r"\p{Lu}(?:\p{Ll}+|['’](?=\p{Lu}))(?:[-'’]?\p{Lu}\p{Ll}+)*"
# Added to surnames and given names when those of the lists are used up.
_SYLLABLES = {"latin": "ba do ka le li mo na ri sa to va ze".split(), "cyrillic": "ба до ка ле ли мо на ри са то ва зе".split()}
_ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
# A text without any of these holds no entity; plain searches are quicker than the patterns.
_TITLES = [*MALE.split("|"), *FEMALE.split("|")]
_HINTS = ["password=", "token", *_TITLES]


def _contains(*words: str) -> Column:
    found = F.lit(False)
    for word in words:
        found = found | F.col("text").contains(word)
    return found


def _type(value: Column) -> Column:
    out = F.lit("name")
    # The last shape is tried first: a card number also has the shape of a phone number.
    shapes = {"phone": r"^[+(0-9][0-9 ()-]*$", "card": r"^(?:[0-9][ -]?){13,}$", "address": r"^(?:[0-9]{1,3}\.){3}[0-9]{1,3}$", "email": f"^{PATTERNS['email']}$"}
    for name, shape in shapes.items():
        out = F.when(value.rlike(shape), name).otherwise(out)
    return out


def _draws(key: str, tries: str, *parts: str) -> Column:
    """128 keyed bytes for an entity, as hexadecimal text."""
    text = F.concat_ws("\x1f", F.lit(key), F.col(tries).cast("string"), *[F.col(p) for p in parts])
    return F.concat(F.sha2(text, 512), F.sha2(F.concat(F.lit("+"), text), 512))


def _byte(draws: Column, i: Column) -> Column:
    return F.conv(F.substring(draws, (i % 128 * 2 + 1).cast("int"), F.lit(2)), 16, 10).cast("int")


def _same_shape(value: Column, draws: Column, fixed: Column, whole: bool = False) -> Column:
    """Each digit and ASCII letter from position ``fixed`` on replaced by another of its kind.

    With ``whole`` other letters and signs are replaced too; only ``-_.:/`` stay.
    """
    pick = lambda letters, i: F.substring(F.lit(letters), (_byte(draws, i) % len(letters) + 1).cast("int"), F.lit(1))
    kinds = {"[0-9]": "0123456789", "[a-z]": "abcdefghijklmnopqrstuvwxyz", "[A-Z]": "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    if whole:
        kinds |= {r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшэюя", r"\p{L}": "abcdefghijklmnopqrstuvwxyz", "[^-_.:/]": "!#$%&*+=?@^~"}

    def change(c, i):
        out = F.when(i < fixed, c)
        for kind, letters in kinds.items():
            out = out.when(c.rlike(kind), pick(letters, i))
        return out.otherwise(c)

    return F.array_join(F.transform(F.split(value, ""), change), "")


def _more(sign: str, after: int) -> Column:
    """Signs that make an entity longer once it was drawn more than ``after`` times, more with each draw."""
    return F.repeat(F.lit(sign), (F.greatest(F.col("tries") - after, F.lit(0)) * 4).cast("int"))


def _with_check_digit(number: Column) -> Column:
    """The number with its last digit set so that the Luhn sum is a multiple of 10."""
    digits = F.reverse(F.split(F.regexp_replace(number, "[^0-9]", ""), ""))
    doubled = F.transform(digits, lambda d, i: F.when(i == 0, 0).when(i % 2 == 1, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda a, b: a + b)
    return F.concat(F.expr("''"), F.substring(number, F.lit(1), F.length(number) - 1), ((10 - total % 10) % 10).cast("string"))


def _surrogate(key: str) -> Column:
    value, draws = F.col("value"), F.col("_draws")
    address = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (_byte(draws, i) % 223 + 1).cast("string")), ".")
    domain = F.substring_index(value, ".", -1)
    mail = F.concat(_same_shape(F.concat(_more("a", 2), F.substring(value, F.lit(1), F.length(value) - F.length(domain))), draws, F.lit(0)), domain)
    pick = lambda names, i: F.element_at(F.array(*[F.lit(n) for n in names]), (_byte(draws, F.lit(i)) % len(names) + 1).cast("int"))
    cyrillic = value.rlike(r"\p{IsCyrillic}")
    syllables = lambda script: F.array_join(
        F.transform(F.sequence(F.lit(0), F.greatest(F.col("tries") - 2, F.lit(0)) * 3), lambda i: F.when(i > 0, F.element_at(
            F.array(*[F.lit(x) for x in _SYLLABLES[script]]), (_byte(draws, i + 2) % len(_SYLLABLES[script]) + 1).cast("int")))), "")
    # Double-barrelled names give enough distinct ones for most corpora.
    double = lambda names, script: F.concat(F.concat_ws("-", pick(names, 0), pick(names, 1)), syllables(script))
    single = lambda names, script: F.when(F.col("tries") == 0, pick(names, 0)).otherwise(double(names, script))
    given = lambda gender: F.when(cyrillic, single(NAMES[f"{gender}_cyrillic"], "cyrillic")).otherwise(single(NAMES[f"{gender}_latin"], "latin"))
    family = F.when(cyrillic, double(SURNAMES["cyrillic"], "cyrillic")).otherwise(double(SURNAMES["latin"], "latin"))
    name = F.when(F.col("type") == "surname", family).when(F.col("gender") == "female", given("female")).otherwise(given("male"))
    phone = _same_shape(F.concat(value, _more("0", 8)), draws, F.length(F.regexp_extract(value, _COUNTRY, 0)))
    secret = _same_shape(F.concat(value, _more("a", 2)), draws, F.when(value.rlike("^AKIA[A-Z0-9]{16}$"), 4).otherwise(0), whole=True)
    kind = F.col("type")
    return (F.when(kind == "email", mail).when(kind == "phone", phone).when(kind == "address", address)
        .when(kind == "card", _with_check_digit(_same_shape(value, draws, F.lit(0)))).when(kind == "secret", secret).otherwise(name))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """type, gender, value and surrogate of every distinct entity (type, gender, value).

    No two entities of a type share a surrogate, and none is the value of a real one. Of the
    entities that collide, all but the first are drawn again, until none do.
    """
    ensure_checkpoint_dir(entities.sparkSession)
    own = entities.distinct().withColumn("tries", F.lit(0))
    real = entities.select("type", F.col("value").alias("surrogate"), F.lit(True).alias("_real")).distinct().checkpoint()
    while True:
        drawn = own.withColumn("_draws", _draws(key, "tries", "type", "gender", "value")).withColumn("surrogate", _surrogate(key)).drop("_draws")
        rank = F.row_number().over(Window.partitionBy("type", "surrogate").orderBy("tries", "value", "gender"))
        judged = drawn.withColumn("_rank", rank).join(real, ["type", "surrogate"], "left").withColumn("_again", (F.col("_rank") > 1) | F.col("_real").isNotNull()).checkpoint()
        if not judged.where("_again").limit(1).count():
            return judged.select("type", "gender", "value", "surrogate")
        own = judged.select("type", "gender", "value", (F.col("tries") + F.col("_again").cast("int")).alias("tries"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Every row with the personal data in ``text`` replaced, and ``replaced``, the number of places.

    Text around the entities stays as it is, byte for byte. Null, blank and clean texts pass
    unchanged with 0. Mail addresses count as equal in any letter case. A word that follows a title
    as a name counts as that name in its whole text. Rows need no distinct
    doc_id; other columns are kept, except one named ``replaced``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    columns = [c for c in docs.columns if c != "replaced"]
    docs = docs.select(*columns)
    hinted = F.coalesce(F.col("text").rlike("[0-9@]") | _contains(*_HINTS), F.lit(False))
    titled = lambda titles, name: F.when(
        _contains(*_TITLES), F.regexp_extract_all("text", F.lit(rf"(?<!\p{{L}})(?:{titles})\.? {name}"), F.lit(1))
    ).otherwise(F.array().cast("array<string>"))
    words = F.split(F.array_join(titled(f"{MALE}|{FEMALE}", f"({_NAME}(?: {_NAME})?)"), " "), " ")
    # Longer names come first, as the first one that fits is taken.
    names = F.array_join(F.sort_array(F.array_distinct(words), asc=False), "|")
    pattern = F.when(F.col("_names") == "", F.lit(_ANY)).otherwise(F.concat(F.lit(f"{_ANY}|(?<!\\p{{L}})(?:"), "_names", F.lit(r")(?!\p{Ll})")))
    dirty = (
        docs.where(hinted)
        .withColumns({"_names": names, "_women": titled(FEMALE, f"({_NAME}) {_NAME}"), "_men": titled(MALE, f"({_NAME}) {_NAME}")})
        .withColumn("_found", F.regexp_extract_all("text", pattern, F.lit(0)))
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint()
    )
    clean = docs.where(~hinted).withColumn("replaced", F.lit(0))

    before = F.split("text", pattern, -1)
    places = dirty.select("_row", "_women", "_men", before.alias("_gaps"), "_found", F.posexplode("_found").alias("at", "found"))
    gap = F.get("_gaps", F.col("at"))
    kind = F.when(F.col("found").rlike("^AKIA[A-Z0-9]{16}$") | gap.rlike("(?:password=|token = \"|token=)$"), "secret").otherwise(_type(F.col("found")))
    # The second word of a name is the surname; a word alone is one unless it is somebody's given name.
    last = (gap == " ") & F.coalesce(F.get("_found", F.col("at") - 1).rlike(f"^{_NAME}$"), F.lit(False))
    title = F.regexp_extract(gap, r"(\p{L}+)\.? $", 1)
    woman, man = F.array_contains("_women", F.col("found")), F.array_contains("_men", F.col("found"))
    gender = F.when(woman & ~(man & title.rlike(f"^(?:{MALE})$")), "female").when(man, "male").otherwise("")
    places = places.select("_row", "at", kind.alias("type"), "found", gender.alias("gender"), last.alias("last"))
    named = F.col("type") == "name"
    places = places.select(
        "_row", "at",
        F.when(named & (F.col("last") | (F.col("gender") == "")), "surname").otherwise(F.col("type")).alias("type"),
        F.when(named & ~F.col("last"), F.col("gender")).otherwise("").alias("gender"),
        F.when(F.col("type") == "email", F.lower("found")).otherwise(F.col("found")).alias("value"),
        (named & F.col("last")).alias("last"),
    ).checkpoint()
    known = assign_surrogates(places.select("type", "gender", "value"), key)
    filled = places.join(known, ["type", "gender", "value"]).groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("at", "surrogate", "last"))).alias("_new"))
    text = F.array_join(F.zip_with(before, F.col("_new.surrogate"), lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    changed = dirty.join(filled, "_row", "left").select(
        *[(F.when(F.col("_new").isNull(), F.col("text")).otherwise(text).alias("text") if c == "text" else F.col(c)) for c in columns],
        F.coalesce(F.size(F.filter("_new", lambda x: ~x["last"])), F.lit(0)).alias("replaced"),
    )
    return clean.unionByName(changed)
