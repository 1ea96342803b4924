"""Surrogates for personal data: keyed replacements that keep type, gender, script and format.

The same entity gets the same surrogate in every document and spelling, and two entities never
share one. Everything runs in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.columns import set_aside
from paddock.session import checkpoint_root

# Titles that announce a person's name, by the gender they carry.
MALE_TITLES = (
    "Mr", "Mister", "Sir", "Lord", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "Signor", "Senhor", "Господин", "г-н", "Κύριος", "Κύριε",
)
FEMALE_TITLES = (
    "Mrs", "Ms", "Miss", "Madam", "Lady", "Dame", "Frau", "Madame", "Mme", "Mademoiselle", "Mlle", "Señora", "Sra", "Señorita", "Srta",
    "Dra", "Signora", "Senhora", "Госпожа", "г-жа", "Κυρία",
)
OTHER_TITLES = ("Dr", "Doctor", "Doktor", "Docteur", "Prof", "Professor", "Mx", "Rev", "Reverend", "Judge", "Captain", "Доктор", "Профессор", "Δρ")
# Capitalised words that are no part of a name, as in a headline.
NO_NAMES = (
    "The An And Or But If Of In On At To For From With By As Is Are Was Were Has Had Have Do Does Did Not No You Your My Me His Her He "
    "She It Its We Our They Their This That These Those What When Where Who Why How Der Die Das Und Le La Les Et El Los Las Y"
).split()

# Syllables that names are built from, by script; a last syllable shows the gender.
SYLLABLES = {
    "latin": "ba be da do fa ga jo ka le lo ma mi na ne no pa ra re ri ro sa se ta ti to va vi za".split(),
    "cyrillic": "ба бе да до фа га жо ка ле ло ма ми на не но па ра ре ри ро са се та ти то ва ви за".split(),
    "greek": "βα βε δα δο φα γα ζο κα λε λο μα μι να νε νο πα ρα ρε ρι ρο σα σε τα τι το".split(),
}
ENDINGS = {"latin": ("n", "na"), "cyrillic": ("н", "на"), "greek": ("ς", "να")}

TITLES = "|".join(sorted(MALE_TITLES + FEMALE_TITLES + OTHER_TITLES, key=len, reverse=True))
TITLE = rf"(?:{TITLES})\.?[\s\p{{Z}}]{{1,2}}"
NAME_WORD = r"\p{Lu}[\p{L}\p{M}]+"
# What may stand before a word of a name: initials, particles, and a letter with an apostrophe.
LEAD = r"(?:\p{Lu}(?:\. ?| )){0,3}(?:(?:van|von|der|den|de|del|della|di|da|dos|du|la|le|el|al|bin|ibn|zu|ter) ){0,3}(?:\p{L}['’])?"
NAME_PART = rf"{LEAD}(?!(?:{TITLES}|{'|'.join(NO_NAMES)})(?![\p{{L}}\p{{M}}])){NAME_WORD}"
TITLED_NAME = rf"(?<![\p{{L}}\p{{M}}])(?:{TITLE}){{1,3}}{NAME_PART}(?:[ \u00a0-]{NAME_PART}){{0,3}}"
YEAR = "(?:1[89]|20)[0-9]{2}"
# Digits that are a date or nothing but years are no number of a person.
NO_DATE = rf"(?!{YEAR}-[01][0-9]-[0-3][0-9](?![0-9])|{YEAR}(?:[ -]{YEAR})+(?![ -]?[0-9]))"
# What counts as an entity, by type; where two could start at one place the first wins.
PATTERNS = {
    "email": r"(?<![\p{L}\p{M}\p{N}._%+-])[\p{L}\p{M}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "secret": r"(?<![\p{L}\p{N}])(?=[A-Za-z_-]*[0-9])[0-9A-Za-z_-]{24,}(?![\p{L}\p{N}])",
    "address": r"(?<![\p{N}.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![\p{N}]|\.[0-9])",
    "phone": r"(?<![\p{N}])(?:\+[0-9]{1,3}[ .-]?)?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\p{N}])",
    "number": r"(?<![\p{N}.])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\p{N}])|(?<![\p{N}.,])" + NO_DATE + r"[0-9](?:[ -]?[0-9]){8,18}(?![\p{N}])",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
# In documents that name a person, every capitalised word may be a mention.
ANY_OR_WORD = rf"{ANY}|(?<![\p{{L}}\p{{M}}\p{{N}}]){NAME_WORD}(?![\p{{L}}\p{{M}}\p{{N}}@])"
# Documents without any of these cannot hold an entity, which spares them the search.
HINT = "[0-9@]"
TITLE_HINT = rf"(?<![\p{{L}}\p{{M}}]){TITLE}"


def entity_type(entity: Column) -> Column:
    """Type of a found entity, from its own characters."""
    return (
        F.when(entity.contains("@"), "email")
        .when(entity.rlike(r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$"), "address")
        .when(entity.rlike(r"^[+(]|^[0-9]{3}[ .)-]+[0-9]{3}[ .-][0-9]{4}$"), "phone")
        .when(entity.rlike(r"^[0-9][0-9 -]*$"), "number")
        .when(entity.rlike(r"[0-9]"), "secret")
        .otherwise("name")
    )


def canonical(entity: Column, kind: Column) -> Column:
    """The form all spellings of one entity share: letters in lower case, phones by their last ten digits."""
    digits = F.regexp_replace(entity, "[^0-9]", "")
    return (
        F.when(kind == "phone", F.right(digits, F.lit(10)))
        .when(kind == "number", digits)
        .when(kind.isin("email", "name"), F.lower(entity))
        .otherwise(entity)
    )


def _byte(digest: Column, i: Column) -> Column:
    """The i-th byte of a hex digest, starting over at its end."""
    return F.conv(F.substr(digest, F.pmod(i, F.lit(60)) + 1, F.lit(4)), 16, 10).cast("int")


def _surrogate(kind: Column, value: Column, gender: Column, attempt: Column, key: str) -> Column:
    """A replacement for a canonical value: same length and character classes, other characters."""
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, value, attempt.cast("string")), 256)
    pick = lambda letters, i: F.substr(F.lit(letters), F.pmod(_byte(digest, i), F.lit(len(letters))) + 1, F.lit(1))
    character = lambda c, i: (
        F.when(c.rlike("[0-9]"), pick("0123456789", i))
        .when(value.rlike("^[0-9a-f]+$"), pick("abcdef", i))
        .when(value.rlike("^[0-9A-F]+$"), pick("ABCDEF", i))
        .when(c.rlike("[A-Z]"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ", i))
        .when(c.rlike(r"\p{IsCyrillic}"), pick("абвгдежзиклмнопрстуфхцчшэюя", i))
        .when(c.rlike(r"\p{IsGreek}"), pick("αβγδεζηθικλμνξοπρστυφχψω", i))
        .when(c.rlike(r"\p{L}"), pick("abcdefghijklmnopqrstuvwxyz", i))
        .otherwise(c)
    )
    spelled = F.array_join(F.transform(F.split(value, ""), character), "")
    octets = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: F.pmod(_byte(digest, i * 5), F.lit(254)) + 1)

    def name(script: str) -> Column:
        syllable = lambda i: F.element_at(
            F.array(*map(F.lit, SYLLABLES[script])), F.pmod(_byte(digest, i * 7), F.lit(len(SYLLABLES[script]))) + 1
        )
        ending = F.when(gender == "f", ENDINGS[script][1]).otherwise(ENDINGS[script][0])
        return F.initcap(F.concat(F.array_join(F.transform(F.sequence(F.lit(0), attempt + 2), syllable), ""), ending))

    named = (
        F.when(value.rlike(r"^\p{IsCyrillic}"), name("cyrillic"))
        .when(value.rlike(r"^\p{IsGreek}"), name("greek"))
        .otherwise(name("latin"))
    )
    return F.when(kind == "address", F.array_join(octets, ".")).when(kind == "name", named).otherwise(spelled)


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``kind``, ``value``, ``surrogate`` for distinct (kind, value, gender) rows.

    A surrogate that another entity has too, or that is itself an entity, is drawn again for all
    but the first of its holders, until none is left.
    """
    drawn = entities.withColumn("attempt", F.lit(0))
    while True:
        named = drawn.withColumn(
            "surrogate", _surrogate(F.col("kind"), F.col("value"), F.col("gender"), F.col("attempt"), key)
        ).checkpoint()
        first = named.groupBy("kind", "surrogate").agg(F.min("value").alias("holder"), F.count("*").alias("n"))
        taken = named.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        checked = named.withColumn("match", F.when(F.col("kind") == "name", F.lower("surrogate")).otherwise(F.col("surrogate")))
        clashes = (
            checked.join(first.where("n > 1").drop("n"), ["kind", "surrogate"], "left")
            .join(taken.withColumnRenamed("surrogate", "match"), ["kind", "match"], "left")
            .withColumn("again", F.coalesce(F.col("value") != F.col("holder"), F.lit(False)) | F.col("real").isNotNull())
        )
        if clashes.where("again").isEmpty():
            return named.select("kind", "value", "surrogate")
        drawn = clashes.select("kind", "value", "gender", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))


def _formatted(entity: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate in the entity's own format: its punctuation, and letter case of e-mail addresses."""
    digits = F.regexp_replace(entity, "[^0-9]", "")
    lead = F.length(digits) - F.length(surrogate)
    place = lambda i: F.length(F.regexp_replace(F.substr(entity, F.lit(1), i + 1), "[^0-9]", "")) - lead
    woven = F.array_join(
        F.transform(
            F.split(entity, ""),
            lambda c, i: F.when(c.rlike("[0-9]") & (place(i) > 0), F.substr(surrogate, place(i), F.lit(1))).otherwise(c),
        ),
        "",
    )
    shouted = (F.upper(entity) == entity) & (kind == "email")
    return F.when(kind.isin("phone", "number"), woven).when(shouted, F.upper(surrogate)).otherwise(surrogate)


def _entities(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``entity``, ``kind``, ``value`` of all entities, and what a word of a name says of gender.

    A name gives a row for each of its words, with the lower-case word as entity.
    """
    text, entity, kind = F.col("text"), F.col("entity"), F.col("kind")
    search = lambda hint, pattern: F.when(text.rlike(hint), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(F.array().cast("array<string>"))
    phrases = (
        docs.select("doc_id", F.explode(F.array_distinct(F.concat(search(HINT, ANY), search(TITLE_HINT, TITLED_NAME)))).alias("entity"))
        .withColumn("kind", entity_type(entity))
        .withColumn("titled", F.when(kind == "name", entity))
    )
    name = F.regexp_replace(entity, rf"^(?:{TITLE})+", "")
    words = F.when(kind == "name", F.regexp_extract_all(name, F.lit(NAME_WORD), F.lit(0))).otherwise(F.array(entity))
    has_title = lambda titles: F.coalesce(F.col("titled").rlike(rf"^(?:{'|'.join(titles)})(?![\p{{L}}\p{{M}}])"), F.lit(False))
    return (
        phrases.select("doc_id", "kind", "titled", F.posexplode(words).alias("place", "entity"))
        .withColumn("value", canonical(entity, kind))
        .select(
            "doc_id",
            F.when(kind == "name", F.col("value")).otherwise(entity).alias("entity"),
            "kind",
            "value",
            has_title(FEMALE_TITLES).alias("female"),
            (has_title(MALE_TITLES) | (F.col("place") > 0)).alias("male_or_surname"),
        )
    )


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """The columns of ``docs`` with surrogates in ``text``, and ``n_replaced``, the places changed.

    A person's name is found by a title before it. Each of its words has one surrogate, which
    replaces every capitalised mention in that document: the full name, the surname or the given name,
    with or without a title. Initials stay.

    ``key`` is a secret: the same key gives the same surrogates for the same table. A null text
    stays null with 0 places, as does a text without entities. Repeated rows are changed alike. Other
    columns stay as they are, whatever their names, but for one named ``n_replaced``, which is replaced. Entities travel as distinct values, so one that fills a
    third of all documents is one row.
    """
    checkpoint_root(docs.sparkSession)
    text = F.col("text")
    found = _entities(docs).checkpoint()
    is_female = F.bool_or("female") & ~F.bool_or("male_or_surname")
    people = found.groupBy("kind", "value").agg(F.when(is_female, "f").otherwise("m").alias("gender"))
    surrogates = assign_surrogates(people, key)
    spellings = found.select("entity", "kind", "value").distinct().join(surrogates, ["kind", "value"])
    spellings = spellings.select("entity", _formatted(F.col("entity"), F.col("kind"), F.col("surrogate")).alias("new"))
    per_doc = (
        found.groupBy("doc_id", "entity")
        .agg(F.bool_or(F.col("kind") == "name").alias("is_name"))
        .join(spellings, "entity")
        .groupBy("doc_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("entity", "new"))).alias("_new"), F.bool_or("is_name").alias("_named"))
        .withColumnRenamed("doc_id", "_id")
    )
    rows, columns = set_aside(docs)
    joined = rows.join(per_doc, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    pieces = joined.withColumns(
        {
            "_between": F.when(F.col("_named"), F.split(text, ANY_OR_WORD, -1)).when(~F.col("_named"), F.split(text, ANY, -1)),
            "_found": F.when(F.col("_named"), F.regexp_extract_all(text, F.lit(ANY_OR_WORD), F.lit(0))).when(
                ~F.col("_named"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
            ),
        }
    )

    def replacement(e: Column) -> Column:
        word = F.element_at(F.col("_new"), F.lower(e))
        return F.when(~is_word(e), F.element_at(F.col("_new"), e)).when(F.upper(e) == e, F.upper(word)).otherwise(word)

    is_word = lambda e: ~e.rlike("[0-9@]")
    pieces = pieces.withColumn("_put", F.transform("_found", replacement))
    # The words of one name are one place.
    goes_on = lambda i: (
        is_word(F.get("_found", i))
        & is_word(F.get("_found", i - 1))
        & F.get("_put", i - 1).isNotNull()
        & F.get("_between", i).rlike(rf"^(?:[ \u00a0-]{LEAD}|['’])$")
    )
    places = F.filter("_put", lambda new, i: new.isNotNull() & ~(F.col("_named") & (i > 0) & F.coalesce(goes_on(i), F.lit(False))))
    put = F.zip_with("_put", "_found", lambda new, e: F.coalesce(new, e))
    rewritten = F.array_join(F.zip_with("_between", put, lambda b, e: F.concat(b, F.coalesce(e, F.lit("")))), "")
    done = pieces.withColumns({"new_text": F.coalesce(rewritten, text), "places": F.coalesce(F.size(places), F.lit(0)).cast("long")})
    return done.select(
        *[F.col("new_text").alias(c) if c == "text" else columns[c] for c in docs.columns if c != "n_replaced"],
        F.col("places").alias("n_replaced"),
    )
