"""Personal data replaced by surrogates that read like the real thing.

E-mail addresses, phone and card numbers, IP addresses, account numbers and names
after a title or a common given name are found by patterns; so are all further
mentions of these names in the same text.  Each is cut into
units, such as a surname or a domain, and every distinct unit of the corpus gets
one replacement, derived from a secret key:

* the same unit always gets the same replacement, so mentions of one person or
  company still belong together across documents;
* given names become other given names of the same gender and script;
* other replacements keep length, punctuation, script, case and, for surnames, the
  title and the ending that tells the gender; card numbers keep a valid check digit;
* replacements are compared with each other and with all real units.  A unit
  whose replacement is taken is given the next one, so different units stay
  different and no replacement is somebody else's data.

Everything runs as DataFrame operations; texts without personal data are neither
shuffled nor changed.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.given_names import GIVEN, LISTS, NO_SURNAME, PLACE, any_of
from adpulse.session import checkpoint_root, scratch_path
from adpulse.sources.tables import load

TITLES = any_of((
    "Mrs|Mr|Ms|Mx|Miss|Mister|Madam|Sir|Lady|Lord|Dame|Dr|Doctor|Prof|Professor|Reverend|Rev|Herrn|Herr|Frau|Fräulein|Frl|Doktor|Monsieur|Madame|Mademoiselle|Mme|Mlle|MM|Docteur|Professeur|Maître"
    "|Señorita|Señora|Señor|Srta|Sra|Sr|Don|Doña|Dra|Doctora|Profesora|Profesor|Господин|Госпожа|Доктор|Профессор|Κύριος|Κυρία|Κύριε|Δρ"
).split("|"))
# Repeated groups are possessive or have an upper bound: the others take a stack frame for each repeat.
NAME = rf"(?!{NO_SURNAME}(?!\p{{L}}))\p{{Lu}}(?:['’-]?\p{{L}})++"
#: Between a title or given name and the surname.
INITIALS = r"(?:\p{Lu}\.\h?){0,5}"
PARTICLE = r"(?:[Vv]an|[Vv]on|vom|[Dd]er|den|[Dd]e|[Dd]el|[Dd]u|di|da|dos|[Ll]as?|los|[Ll]es?|zum?|zur|y)\h"
PARTICLES = f"(?:{PARTICLE}){{0,4}}"
#: Codes of countries, as long as each is.
COUNTRY = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: Only after such a word are nine or ten digits in a row a phone number, and not some other one.
CALL = "call|dial|ring|text|phone|telephone|tel|mobile|cell|fax|whatsapp|telefon|handy|anruf|téléphone|portable|appelez|teléfono|móvil|llame"
#: Phone numbers as written at home in the languages of the corpus.
NATIONAL = (
    r"(?:1[ .-]?)?\d{3}[ .-]\d{3}[ .-]\d{4}|\d{3}-\d{4}",  # North America
    r"0[1-9](?:[ .-]?\d{2}){4}",  # France
    r"[6-9]\d{2}[ -]\d{3}[ -]?\d{3}|[6-9]\d{2}[ -]\d{2}[ -]?\d{2}[ -]?\d{2}|[89]\d[ -]\d{3}[ -]?\d{2}[ -]?\d{2}",  # Spain
    r"0[1-9]\d{1,4} ?[ /-] ?\d(?:[ -]?\d){4,9}|0[1-9]\d{7,10}",  # Germany, Austria, Switzerland and Britain
    rf"(?<=(?i:{CALL})[.:]?\h{{0,2}})(?:1?[2-9]\d{{9}}|[6-9]\d{{8}})",
)
#: With a country's code: where the length is known, no further digits are taken.
ABROAD = r"(?:\+|00)(?:(?:33|34)(?:[ .-]?\(0\))?(?:[ .-]?\d){9}|1(?:[ .()-]{0,2}\d){10}|[1-9](?:[ ./()-]{0,2}\d){7,14})"
#: Letters beyond ASCII, as ranges: these are tested faster than by category.
BEYOND = r"\u00C0-\u1FFF\u3040-\uD7FF"
HEX = "[0-9A-Fa-f]{1,4}"
#: What is looked for, in this order where several could begin at the same place.
PATTERNS = {
    "email": rf"(?<![\w.%+{BEYOND}-])[\w.%+{BEYOND}-]++@[A-Za-z0-9{BEYOND}-]+(?:\.[A-Za-z0-9{BEYOND}-]+)++",
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "address": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)",
    # Without a digit it is more likely a name in a program, such as "Face::add".
    "address6": rf"(?<![\w:.])(?=[A-Fa-f:]*\d)(?:(?:{HEX}:){{7}}{HEX}|(?:{HEX}(?::{HEX}){{0,6}})?::(?:{HEX}(?::{HEX}){{0,6}})?)(?![\w:]|\.\d)",
    "phone": rf"(?<![\w-]|\d[.,])(?:{'|'.join(NATIONAL)})(?![\w-])|(?<!\w){ABROAD}(?!\w)|(?<!\w)(?:\+?\d{{1,3}}[ .-]?)?\(\d{{2,5}}\)(?:[ ./-]?\d){{6,9}}(?!\w)",
    # Cards have 16 digits, or fewer or more after certain first ones. Book numbers and times in milliseconds have 13.
    "number": r"(?<![\w.-])(?:\d{3}-\d{2}-\d{4}|3[47](?:[ -]?\d){13}|3[0689](?:[ -]?\d){12}|6(?:[ -]?\d){18}|\d(?:[ -]?\d){15})(?![\w-])",
    "name": rf"(?<![\p{{L}}\p{{N}}_])(?:(?:(?:{TITLES})(?:\.\h?|\h)){{1,5}}{INITIALS}{PARTICLES}{NAME}(?:\h{INITIALS}{PARTICLES}{NAME})?|(?<!(?:{PLACE})\h)(?:{GIVEN}(?:-{NAME})?\h){{1,4}}{INITIALS}{PARTICLES}{NAME})",
}
#: What a hit of each kind can begin with, tested first: most places in a text fail here at once.
BEGINS = {"account": r"[A-Z]", "address": r"\d", "address6": "[0-9A-Fa-f]{0,4}:[0-9A-Fa-f:]", "phone": r"[\d+(]", "number": r"\d", "name": r"\p{Lu}"}
FOUND = "|".join(f"(?={BEGINS[k]})(?:{p})" if k in BEGINS else f"(?:{p})" for k, p in PATTERNS.items())
#: Letters and digits that may stand for each other. Vowels stay vowels, so names can be spoken.
ALPHABETS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèùâêîôûäëïöü", "çñß", "аеиоуыэюя", "бвгджзклмнпрстфхцчш", "αεηιουω", "βγδζθκλμνξπρστφχψ", "άέήίόύώ")
#: Letters of all other scripts are replaced by these.
LATIN = "abcdefghijklmnopqrstuvwxyz"
OTHER_SCRIPT = r"^[\p{L}&&[^\p{IsLatin}\p{IsCyrillic}\p{IsGreek}]]$"
ATTEMPTS = 8


def _at(text: Column, position: Column, size: int = 1) -> Column:
    return text.substr(position.cast("int"), F.lit(size))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once even where ``use`` needs it for every letter."""
    return F.transform(F.array(value), use)[0]


def _kind(hit: Column) -> Column:
    """Which pattern found a hit: the first that matches it whole. Some phone numbers need the word before them for that."""
    whole = (F.when(hit.rlike(rf"^(?:{p})$"), F.lit(kind)) for kind, p in PATTERNS.items())
    return F.coalesce(*whole, F.when(hit.rlike(r"^\d+$"), "phone"), F.lit("name"))


def _names(names: list[str]) -> Column:
    return F.split(F.lit(" ".join(names)), " ")


def _is_given(word: Column) -> Column:
    """Whether a word in lower case is a common given name, or two of them with a hyphen."""
    known = _names(sorted(set().union(*LISTS.values())))
    return F.array_contains(known, F.substring_index(word, "-", 1)) & F.array_contains(known, F.substring_index(word, "-", -1))


def _given_name(plain: Column, attempt: Column, digest: Column) -> Column:
    """Another name from the list that ``plain`` is in. Later attempts join two, as in "Annamaria": a large corpus has all the single ones."""

    def pick(names: list[str], at: int) -> Column:
        return _names(names)[(F.conv(_at(digest, F.lit(at), 8), 16, 10).cast("long") % len(names)).cast("int")]

    first = F.substring_index(plain, "-", 1)
    return F.coalesce(*(F.when(F.array_contains(_names(names), first), F.concat(pick(names, 1), F.when(attempt > 3, pick(names, 9)).otherwise(""))) for names in LISTS.values()))


def _units(hit: Column, kind: Column) -> Column:
    """A hit as consecutive ``(kind, unit)`` parts; those of kind ``kept`` stay as they are."""

    def part(name: str, text: Column) -> Column:
        return F.struct(F.lit(name).alias("kind"), text.alias("unit"))

    def cut(pattern: str, group: int) -> Column:
        return F.regexp_extract(hit, pattern, group)

    # The same number may be written with a country's code or with a leading 0 or 1.
    mail, phone = r"^(.*)@(.*)(\.[^.]*)$", rf"^((?:\+|00){COUNTRY}(?:[ ./-]?\(0\))?|\(?0|1(?=\D|\d{{10}}$)|)(.*)$"
    owned = r"['’]s(?!\p{L})"
    words = F.transform(
        F.regexp_extract_all(hit, F.lit(rf"(?:{TITLES})\.|\p{{Lu}}\.|{PARTICLE}|{owned}|(?:(?!{owned})\S)++|\s+"), F.lit(0)),
        lambda w: F.struct(
            F.when(w.rlike(rf"^(?:{TITLES})\.?$|\s$|^{owned}"), "kept")
            .when(w.endswith("."), "initial")
            .when(_is_given(F.lower(w)), "given")
            .otherwise("name")
            .alias("kind"),
            w.alias("unit"),
        ),
    )
    return (
        F.when(kind == "email", F.array(part("mailbox", cut(mail, 1)), part("kept", F.lit("@")), part("domain", cut(mail, 2)), part("kept", cut(mail, 3))))
        .when(kind == "phone", F.array(part("kept", cut(phone, 1)), part("phone", cut(phone, 2))))
        .when(kind == "name", words)
        .otherwise(F.array(F.struct(kind.alias("kind"), hit.alias("unit"))))
    )


def _plain(kind: Column, unit: Column) -> Column:
    """What makes two units the same: numbers without punctuation, words without case."""
    return F.when(kind.isin("phone", "number", "account"), F.regexp_replace(F.lower(unit), "[^0-9a-z]", "")).otherwise(F.lower(unit))


def _luhn(digits: Column) -> Column:
    """The check sum of a card number; 0 if it is valid."""

    def worth(c: Column, i: Column) -> Column:
        d = c.cast("int") * (1 + i % 2)
        return F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), worth), F.lit(0), lambda a, b: a + b) % 10


def _replacement(kind: Column, plain: Column, attempt: Column, key: str) -> Column:
    """A keyed replacement for a unit: a listed given name, or else every letter and digit moves within its alphabet."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, plain, attempt.cast("string")), 512)
    return _once(digest, lambda d: _by_digest(kind, plain, attempt, d))


def _by_digest(kind: Column, plain: Column, attempt: Column, digest: Column) -> Column:

    def byte(i: Column) -> Column:
        return F.conv(_at(digest, i * 2 % 128 + 1, 2), 16, 10).cast("int")

    # Names keep their last letter, longer ones two: they tell the gender in many languages.
    ending = F.when(kind != "name", 0).when(F.length(plain) > 4, 2).otherwise(1)

    def moved(c: Column, i: Column, kept: Column) -> Column:
        steps = [
            F.when(F.instr(F.lit(a), c) > 0, _at(F.lit(a), (F.instr(F.lit(a), c) + byte(i) % (len(a) - 1)) % len(a) + 1)) for a in ALPHABETS
        ]
        # Cards keep the digit that names their network, area and exchange codes begin with 2 to 9.
        code = F.when((kind == "phone") & i.isin(0, 3) & c.between("2", "9"), _at(F.lit("23456789"), (c.cast("int") - 1 + byte(i) % 7) % 8 + 1))
        other = F.when(c.rlike(OTHER_SCRIPT), _at(F.lit(LATIN), byte(i) % len(LATIN) + 1))
        hexadecimal = F.when((kind == "address6") & (c != ":"), F.lower(F.hex((F.conv(c, 16, 10).cast("int") + 1 + byte(i) % 15) % 16)))
        return F.when((i >= kept) | ((kind == "number") & (i == 0)), c).otherwise(F.coalesce(code, hexadecimal, *steps, other, c))

    letters = _once(F.length(plain) - ending, lambda kept: F.array_join(F.transform(F.split(plain, ""), lambda c, i: moved(c, i, kept)), ""))
    checked = F.when(
        (kind == "number") & plain.rlike("^[0-9]{13,19}$"),
        F.when(_luhn(plain) == 0, F.concat(letters.substr(F.lit(1), F.length(plain) - 1), ((10 - _luhn(F.concat(letters.substr(F.lit(1), F.length(plain) - 1), F.lit("0")))) % 10).cast("string"))),
    )
    address = F.concat_ws(".", *((byte(F.lit(i)) % most + 1).cast("string") for i, most in enumerate((223, 254, 254, 254))))
    return F.when(kind == "address", address).when(kind == "given", _given_name(plain, attempt, digest)).otherwise(F.coalesce(checked, letters))


def _formatted(kind: Column, unit: Column, new: Column) -> Column:
    """A replacement in the case and punctuation of the mention."""

    def put(c: Column, i: Column, letters: Column) -> Column:
        place = F.when(kind.isin("phone", "number", "account"), F.length(F.regexp_replace(unit.substr(F.lit(1), (i + 1).cast("int")), "[^0-9A-Za-z]", ""))).otherwise(i + 1)
        letter = F.coalesce(F.get(letters, place.cast("int") - 1), F.lit(""))
        return F.when(kind.isin("phone", "number", "account") & ~c.rlike("[0-9A-Za-z]"), c).when(c != F.lower(c), F.upper(letter)).otherwise(letter)

    same_length = _once(F.split(new, ""), lambda letters: F.array_join(F.transform(F.split(unit, ""), lambda c, i: put(c, i, letters)), ""))
    # What no longer fits the mention's form is only longer at its end.
    given = F.when(unit == F.upper(unit), F.upper(new)).otherwise(F.initcap(new))
    return F.when(kind == "kept", unit).when(kind == "address", new).when(kind == "given", given).otherwise(F.concat(same_length, new.substr(F.length(_plain(kind, unit)) + 1, F.length(new))))


def unit_replacements(units: DataFrame, key: str) -> DataFrame:
    """Rows ``(kind, plain, new)`` for distinct ``(kind, plain)``: no two replacements of a kind are equal, and none is a real unit.

    Initials are too few for that and may be shared.  Each pass tries the next replacement for units whose last one is taken; the
    first unit, in order, keeps a shared one.  Where a form allows too few
    different values, a unit that found none after ``ATTEMPTS`` passes gets a
    longer one.
    """
    checkpoint_root(units.sparkSession)
    now = units.select("kind", "plain", F.lit(0).alias("attempt"))
    order = Window.partitionBy("kind", "new").orderBy("attempt", "plain")
    for last in range(ATTEMPTS):
        new = now.withColumn("new", _replacement(F.col("kind"), F.col("plain"), F.col("attempt"), key))
        real = units.select(F.col("kind").alias("k"), F.col("plain").alias("p"), F.lit(True).alias("real"))
        judged = new.withColumn("place", F.row_number().over(order)).join(real, (F.col("kind") == F.col("k")) & (F.col("new") == F.col("p")), "left")
        now = judged.select("kind", "plain", "attempt", "new", ((F.col("kind") != "initial") & (F.col("real").isNotNull() | (F.col("place") > 1))).alias("taken")).checkpoint()
        if not now.where("taken").limit(1).count():
            break
        if last < ATTEMPTS - 1:
            now = now.select("kind", "plain", (F.col("attempt") + F.col("taken").cast("int")).alias("attempt"))
    longer = F.concat("new", F.translate(F.substring(F.sha2(F.concat_ws("|", F.lit(key), "kind", "plain"), 256), 1, 16), "0123456789", "ghijklmnop"))
    return now.select("kind", "plain", F.when(F.col("taken"), longer).otherwise(F.col("new")).alias("new"))


def replace_personal_data(docs: DataFrame, key: str, path: str | None = None) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; all rows and columns stay, others unchanged.

    ``n_chars``, where there is one, is brought up to date in changed rows.  Null
    and empty texts stay as they are.  Equal texts get equal results, so copies
    are worked on once.
    """
    spark = docs.sparkSession
    path = path or scratch_path(spark, "personal-data")
    # The patterns take most of the time, so every text meets them once.
    docs.withColumn("__hits", F.regexp_extract_all(F.col("text"), F.lit(FOUND), F.lit(0))).write.parquet(path)
    searched = spark.read.parquet(path)
    has_hits = F.coalesce(F.size("__hits") > 0, F.lit(False))
    found = searched.where(has_hits).select(F.md5("text").alias("digest"), F.col("__hits").alias("hits")).distinct()

    one = found.select(F.explode("hits").alias("hit")).distinct()
    parts = one.select("hit", F.posexplode(_units(F.col("hit"), _kind(F.col("hit")))).alias("at", "u")).select(
        "hit", "at", "u.kind", "u.unit", _plain(F.col("u.kind"), F.col("u.unit")).alias("plain")
    )
    new = unit_replacements(parts.where("kind <> 'kept'").select("kind", "plain").distinct(), key)
    mentions = parts.join(new, ["kind", "plain"], "left").select(
        "hit", "at", "kind", "unit", _formatted(F.col("kind"), F.col("unit"), F.col("new")).alias("part")
    )
    # A hit has a handful of parts.
    written = mentions.groupBy("hit").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "part"))), lambda x: x["part"]), "").alias("instead"),
        F.collect_list(F.when(F.col("kind").isin("name", "given"), F.struct("unit", "part"))).alias("names"),
    )
    # One list a text, no longer than the text.
    lists = (
        found.select("digest", F.posexplode("hits").alias("at", "hit"))
        .join(written, "hit")
        .groupBy("digest")
        .agg(
            F.transform(F.array_sort(F.collect_list(F.struct("at", "instead"))), lambda x: x["instead"]).alias("__instead"),
            # Backwards, so that a longer name comes before its own beginning.
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("names"))), asc=False).alias("__names"),
        )
        .select(F.col("digest").alias("__digest"), "__instead", "__names", _any_name(F.col("__names.unit")).alias("__any_name"))
    )
    between = F.split(F.col("text"), FOUND, -1)
    text = F.array_join(F.zip_with(between, "__instead", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = searched.where(has_hits).join(lists, F.md5("text") == F.col("__digest")).withColumn("text", text)
    changed = changed.withColumn("text", _further_mentions(F.col("text"), F.col("__any_name"), F.col("__names")))
    columns = [F.char_length("text").cast(t).alias(c) if c == "n_chars" else F.col(c) for c, t in docs.dtypes]
    return searched.where(~has_hits).select(docs.columns).unionByName(changed.select(columns))


def _any_name(names: Column) -> Column:
    """A pattern for whole-word mentions of ``names``; null if there are none."""
    return F.when(F.size(names) > 0, F.concat(F.lit(r"(?<![\p{L}\p{N}_])(?=\p{Lu})(?:"), F.array_join(names, "|"), F.lit(r")(?![\p{L}\p{N}_])")))


def _further_mentions(text: Column, any_name: Column, names: Column) -> Column:
    """``text`` with mentions of names that were found elsewhere in it replaced too. No replacement is a real name, so none is replaced again."""
    instead = F.transform(F.regexp_extract_all(text, any_name, F.lit(0)), lambda m: names["part"][F.array_position(names["unit"], m).cast("int") - 1])
    joined = F.array_join(F.zip_with(F.split(text, any_name, -1), instead, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return F.when(any_name.isNotNull(), joined).otherwise(text)


def secret_key(spark: SparkSession) -> str:
    """The key in the session's setting ``spark.adpulse.surrogates.key``, or else a new random one.

    With a key of your own, later runs give the same surrogates.
    """
    return spark.conf.get("spark.adpulse.surrogates.key", None) or secrets.token_hex(32)


def documents_without_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """All documents under ``base`` with surrogates for personal data, by the session's secret key."""
    return replace_personal_data(load(spark, base, "documents"), secret_key(spark))
