"""Replace personal data by made-up data of the same kind.

E-mail addresses, telephone numbers, payment card numbers, IP addresses and
titled names are found by their form. Given and family names are entities of
their own, without the title, and are also replaced where they stand without one
in the same text. Each distinct entity gets one surrogate,
derived from a secret key, so it is replaced alike in the whole corpus. The
surrogate keeps the form: separators, number of digits, letter case, a card's
check digit, a name's gender and script. Two entities never share a surrogate,
and no surrogate is itself an entity of the corpus; where that would happen,
the later entity draws again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.llm.rows import attach, row_key
from kontor.llm.texts import cut_lineage

_MALE = "Mr|Herr|Herrn|Monsieur|Señor|Sr|Don|Господин|Κύριος"
# Titles that are borne by anyone, also after another title.
_ANYONE = "Dr|Prof|Professor|Doctor|Doktor"
_FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Doña|Госпожа|Κυρία"
# One word of a name, which may have an apostrophe; several can be joined by hyphens.
_WORD = r"(?:\p{Lu}['’])?\p{Lu}\p{L}++"
# What may stand between the words of a name and is kept: initials and small words.
_BETWEEN = r"(?:\p{Lu}\.|von|van|der|den|de|del|la|di|da|zu)"
_TITLES = rf"(?:(?:{_MALE}|{_FEMALE}|{_ANYONE})\.? )+"
# What the patterns of the kinds match, in the order in which they are tried.
KINDS = {
    "email": r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*\.[A-Za-z]{2,}+",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "ip6": r"(?<![\w:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
           r"|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])",
    "card": r"(?<![\d.+-])\d(?:[ -]?\d){12,18}(?![\d]|\.\d)",
    "phone": r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,5}\)|\d{2,5})[ .-]\d{3,4}(?:[ .-]\d{2,5}){1,3}(?!\w|\.\d)"
             r"|(?<![\w.])\+\d{8,15}(?!\w)|(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "name": rf"(?<!\p{{L}}){_TITLES}(?:{_BETWEEN} )*+{_WORD}(?:-{_WORD})*+(?:(?: {_BETWEEN})*+ {_WORD}(?:-{_WORD})*+)*+",
}
ANY = "|".join(f"(?:{pattern})" for pattern in KINDS.values())
# The same with every capitalized word by itself, which may be part of a name.
ANY_WORD = "|".join(f"(?:{pattern})" for pattern in [*list(KINDS.values())[:-1], rf"(?<!\p{{L}}){_WORD}"])
# A character that marks the ends of an entity while a text is taken apart.
EDGE = "\x01"
# Given names by gender and script, and syllables of family names by script.
GIVEN = {
    ("male", "latin"): "Adam Bruno Carl David Emil Felix Hugo Ivan Jonas Leon Marco Oscar Paul Simon Tom Victor",
    ("female", "latin"): "Alma Bella Clara Diana Emma Flora Greta Ida Julia Lena Maria Nora Olga Paula Sara Vera",
    ("male", "cyrillic"): "Андрей Борис Виктор Глеб Денис Егор Иван Кирилл Лев Марк Олег Павел Роман Сергей Тимур Юрий",
    ("female", "cyrillic"): "Алла Вера Галина Дарья Ева Жанна Зоя Инна Кира Лидия Мария Нина Ольга Полина Раиса Юлия",
    ("male", "greek"): "Άρης Γιάννης Δημήτρης Ηλίας Θάνος Κώστας Λουκάς Μάριος Νίκος Πάνος Πέτρος Σπύρος Στέλιος Τάσος Φώτης Χρήστος",
    ("female", "greek"): "Άννα Βασιλική Δάφνη Ελένη Ζωή Ηρώ Θάλεια Ιωάννα Κατερίνα Λίνα Μαρία Νεφέλη Όλγα Ρένα Σοφία Χλόη",
}
SYLLABLES = {
    "latin": "ba be bo da de do ga ka la le lo ma me mo na ra",
    "cyrillic": "ба бе бо да де до га ка ла ле ло ма ме мо на ра",
    "greek": "βα βε βο δα δε δο γα κα λα λε λο μα με μο να ρα",
}
LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"


def pieces(text: F.Column, pattern: str = ANY) -> F.Column:
    """A text taken apart: entities at odd places (from 0), what lies between them at even ones.

    An edge character of the text itself also stands at an odd place, as a
    character that is put back by ``joined``.
    """
    escaped = F.replace(text, F.lit(EDGE), F.lit(f"{EDGE}\x02{EDGE}"))
    return F.split(F.regexp_replace(escaped, pattern, f"{EDGE}$0{EDGE}"), EDGE, -1)


def joined(parts: str, surrogates: str) -> F.Column:
    """Put a text together with each entity replaced."""
    return F.array_join(
        F.transform(
            parts,
            lambda x, i: F.when(i % 2 == 0, x)
            .when(x == "\x02", EDGE)
            .otherwise(F.coalesce(F.element_at(surrogates, x), x)),
        ),
        "",
    )


def kind_of(value: str) -> F.Column:
    """The kind of an entity that one of the patterns has matched."""
    return (
        F.when(F.contains(F.col(value), F.lit("@")), "email")
        .when(F.col(value).rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), "ip")
        .when(F.col(value).rlike(r"^[0-9A-Fa-f]*:"), "ip6")
        .when(F.col(value).rlike(r"^\p{L}"), "name")
        .when(F.col(value).rlike(r"^\d(?:[ -]?\d){12,18}$"), "card")
        .otherwise("phone")
    )


def entities_of() -> F.Column:
    """The entities in a matched ``value``: its given and family names, or else the value itself."""
    names = F.filter(
        F.split(F.regexp_replace("value", f"^{_TITLES}", ""), " "), lambda x: x.rlike(f"^{_WORD}")
    )
    given = F.when(F.col("value").rlike(rf"^(?:{_FEMALE})(?!\p{{L}})"), "female").otherwise("male")
    # The last word is the family name, and so are all words that hyphens join with it.
    return F.when(
        F.col("kind") == "name",
        F.flatten(F.transform(names, lambda name, i: F.transform(F.split(name, "-"), lambda x: F.struct(
            F.when(i < F.size(names) - 1, given).otherwise("family").alias("kind"), x.alias("value")
        )))),
    ).otherwise(F.array(F.struct("kind", "value")))


def identity() -> F.Column:
    """What makes two ways of writing an entity one: a number's digits, an address or a name without case."""
    return (
        F.when(F.col("kind").isin("card", "phone"), F.regexp_replace("value", r"\D", ""))
        .when(F.col("kind").isin("email", "ip6"), F.lower("value"))
        .when(F.col("kind").isin("family", "female", "male"), F.initcap("value"))
        .otherwise(F.col("value"))
    )


def _draw(place: F.Column, count: F.Column | int) -> F.Column:
    """A number below ``count`` for one place of the surrogate, from the entity's keyed seed."""
    return F.pmod(F.xxhash64("seed", place), F.lit(count) if isinstance(count, int) else count).cast("int")


def _pick(choices: F.Column, place: int) -> F.Column:
    return F.get(F.split(choices, " "), _draw(F.lit(place), 16))


def surrogate() -> F.Column:
    """The surrogate of ``identity`` (of a ``kind``) for a ``seed``, in the identity's own form."""
    chars = F.split("identity", "")
    letter = lambda i: F.substring(F.lit(LOWER), _draw(i, 26) + 1, F.lit(1))
    digit = lambda i: _draw(i, 10).cast("string")
    last_dot = F.length("identity") - F.length(F.substring_index("identity", ".", -1))
    email = F.array_join(
        F.transform(
            chars,
            lambda c, i: F.when((i >= last_dot) | ~c.rlike("[a-z0-9]"), c)
            .when(c.rlike("[0-9]"), digit(i)).otherwise(letter(i)),
        ), "",
    )
    ip = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: _draw(i, 254) + 1), ".")
    # A number keeps its first digit (the country or the card's network).
    number = F.array_join(F.transform(chars, lambda c, i: F.when(i == 0, c).otherwise(digit(i))), "")
    script = (
        F.when(F.col("identity").rlike(r"\p{IsCyrillic}"), "cyrillic")
        .when(F.col("identity").rlike(r"\p{IsGreek}"), "greek").otherwise("latin")
    )
    given = reduce(
        lambda other, item: F.when(
            (script == item[0][1]) & (F.col("kind") == item[0][0]), F.lit(item[1])
        ).otherwise(other), GIVEN.items(), F.lit(None).cast("string"),
    )
    syllables = reduce(
        lambda other, item: F.when(script == item[0], F.lit(item[1])).otherwise(other),
        SYLLABLES.items(), F.lit(None).cast("string"),
    )
    hexadecimal = F.array_join(F.transform(
        chars, lambda c, i: F.when(c == ":", c).otherwise(F.lower(F.hex(_draw(i, 15) + 1)))
    ), "")
    # A given name begins like a common one; there are more to tell apart than common ones.
    start = F.when(F.col("kind") == "family", F.initcap(_pick(syllables, 2))).otherwise(_pick(given, 1))
    # Names have a natural length; only those that would collide grow, by a syllable each time.
    name = F.concat(start, _pick(syllables, 3), *[
        F.when(F.col("tries") > tries, _pick(syllables, 4 + tries)).otherwise("") for tries in range(6)
    ])
    return (
        F.when(F.col("kind") == "email", email).when(F.col("kind") == "ip", ip).when(F.col("kind") == "ip6", hexadecimal)
        .when(F.col("kind").isin("family", "female", "male"), name).when(F.col("kind") == "card", _with_check_digit(number))
        .otherwise(number)
    )


def _luhn(digits: F.Column) -> F.Column:
    """The sum that a card number's check digit makes a multiple of ten."""
    doubled = lambda d, i: F.when(i % 2 == 1, F.when(d > 4, 2 * d - 9).otherwise(2 * d)).otherwise(d)
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: doubled(d.cast("int"), i))
    return F.aggregate(values, F.lit(0), lambda total, x: total + x)


def _with_check_digit(number: F.Column) -> F.Column:
    """A valid card number stays valid: its last digit is computed anew."""
    body = F.concat(F.substring(number, F.lit(1), F.length(number) - 1), F.lit("0"))
    valid = F.concat(
        F.substring(number, F.lit(1), F.length(number) - 1),
        F.pmod(10 - _luhn(body) % 10, F.lit(10)).cast("string"),
    )
    return F.when(_luhn(F.col("identity")) % 10 == 0, valid).otherwise(number)


def draw_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """One surrogate for each row of distinct ``kind`` and ``identity``; no two alike, none an entity.

    Colliding entities draw again until none is left; the first in order keeps its surrogate.
    """
    seed = F.sha2(F.concat_ws("\x00", F.lit(key), "kind", "identity", F.col("tries").cast("string")), 256)
    drawn = entities.withColumn("tries", F.lit(0))
    while True:
        drawn = cut_lineage(
            drawn.select("kind", "identity", "tries").withColumn("seed", seed)
            .withColumn("surrogate", surrogate()).drop("seed")
        )
        owner = drawn.groupBy("kind", "surrogate").agg(
            F.min(F.struct("tries", "identity")).alias("owner"), F.count("*").alias("n")
        )
        taken = owner.filter("n > 1").select("kind", "surrogate", F.col("owner.identity").alias("owner"))
        real = entities.select("kind", F.col("identity").alias("surrogate"), F.lit(None).cast("string").alias("owner"))
        again = (
            taken.union(real.join(owner.select("kind", "surrogate"), ["kind", "surrogate"], "left_semi"))
            .groupBy("kind", "surrogate")
            .agg(F.min(F.coalesce("owner", F.lit(""))).alias("owner"))
        )
        if again.isEmpty():
            return drawn.select("kind", "identity", "surrogate")
        drawn = drawn.join(again, ["kind", "surrogate"], "left").withColumn(
            "tries",
            F.col("tries") + F.when(F.col("owner").isNotNull() & (F.col("owner") != F.col("identity")), 1)
            .otherwise(0),
        )


def written_like() -> F.Column:
    """The surrogate in the form of ``value``: a number's separators, an address's capitals."""
    spaced = F.aggregate(
        F.split("value", ""),
        F.struct(F.lit("").alias("text"), F.lit(0).alias("digits")),
        lambda s, c: F.when(
            c.rlike("[0-9]"),
            F.struct(
                F.concat(s["text"], F.substring(F.col("surrogate"), s["digits"] + 1, F.lit(1))).alias("text"),
                (s["digits"] + 1).alias("digits"),
            ),
        ).otherwise(F.struct(F.concat(s["text"], c).alias("text"), s["digits"].alias("digits"))),
        lambda s: s["text"],
    )
    cased = F.array_join(
        F.transform(
            F.split("value", ""),
            lambda c, i: F.when(c.rlike("[A-Z]"), F.upper(F.substring(F.col("surrogate"), i + 1, F.lit(1))))
            .otherwise(F.substring(F.col("surrogate"), i + 1, F.lit(1))),
        ), "",
    )
    return (
        F.when(F.col("kind").isin("card", "phone"), spaced)
        .when(F.col("kind").isin("email", "ip6"), cased)
        .when(F.col("kind").isin("family", "female", "male") & F.col("value").rlike(r"^[^\p{Ll}]{2,}$"), F.upper("surrogate"))
        .otherwise(F.col("surrogate"))
    )


def replace_personal_data(
    documents: DataFrame, key: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Texts with every detected entity replaced by its surrogate.

    Returns one row per input row: the id column as it is, ``text`` and
    ``n_replaced``, where each word of a name counts. Null texts stay null; texts without entities stay as they
    are. Repeated rows and null ids stay. The same ``key`` gives the same
    surrogates for the same corpus. Other columns are not read.
    """
    texts = documents.select(
        row_key(id_column, text_column).alias("key"),
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
    )
    values = (
        texts.filter(F.col("text").rlike(r"@|\d|::|\p{L}\.? \p{Lu}"))
        .select("key", pieces(F.col("text")).alias("parts"))
        .select("key", F.explode(F.array_distinct(F.filter("parts", lambda x, i: (i % 2 == 1) & (x != "\x02")))).alias("value"))
        .withColumn("kind", kind_of("value"))
        .select("key", F.explode(entities_of()).alias("entity"))
        .select("key", "entity.*")
        .distinct()
        .withColumn("identity", identity())
    )
    values = cut_lineage(values)
    drawn = draw_surrogates(values.select("kind", "identity").distinct(), key)
    own = (
        values.join(drawn, ["kind", "identity"])
        .select("key", "value", "kind", written_like().alias("surrogate"))
        # A word that is a family name and a given one in a text is replaced as the family name.
        .groupBy("key", "value")
        .agg(F.min(F.struct("kind", "surrogate")).alias("chosen"))
        .groupBy("key")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("value", "chosen.surrogate"))).alias("surrogates"),
            F.bool_or(F.col("chosen.kind").isin("family", "female", "male")).alias("named"),
        )
    )
    return (
        attach(texts, own)
        .withColumn("parts", F.when(F.col("named"), pieces(F.col("text"), ANY_WORD))
                    .when(F.col("surrogates").isNotNull(), pieces(F.col("text"))))
        .select(
            F.col("id").alias(id_column),
            F.when(F.col("parts").isNull(), F.col("text")).otherwise(joined("parts", "surrogates")).alias("text"),
            F.coalesce(
                F.size(F.filter("parts", lambda x, i: (i % 2 == 1) & F.map_contains_key("surrogates", x))), F.lit(0)
            ).cast("long").alias("n_replaced"),
        )
    )
