"""Line-first cleaning: bad lines go first, then documents that lost too much text.

A line fails if it breaks a punctuation, navigation or boilerplate rule. What is left of a
document decides whether it stays. Everything runs in Spark's own functions.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
SPACE_CHARS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

# Phrases that mark page furniture rather than prose.
BOILERPLATE = (
    "all rights reserved", "cookie policy", "enable javascript", "javascript is disabled", "lorem ipsum",
    "privacy policy", "terms of service", "terms of use", "use of cookies", "uses cookies",
)
# Labels of links and buttons; a line made of them alone is navigation.
NAVIGATION = (
    "about", "back", "contact", "home", "login", "log in", "menu", "next", "previous", "read more", "search",
    "share", "sign in", "sign up", "skip to content", "subscribe",
)

# Words of a line that one boilerplate phrase outweighs.
PHRASE_WORDS = 15
# Labels on lines of their own that make a menu.
MENU_LINES = 4
WORD = r"[^\x20\x09-\x0D]++"
LABEL = rf"^{SPACE}*+{WORD}(?:{SPACE}++{WORD}){{0,2}}+(?<![\p{{Po}}\p{{Pe}}\p{{Pf}}]){SPACE}*+$"


def word_array(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"{SPACE}+"), lambda w: w != "")


def line_fails(line: Column) -> Column:
    """Whether a line breaks a rule by itself; lines without a word never do.

    * Punctuation: two or more words in five end in doubled marks (``!!``) or in a symbol of
      ``#*$%&|<>``, or are web addresses.
    * Navigation: three or more separators stand between short labels, or the line is one known label.
    * Boilerplate: known phrases occur, one for every ``PHRASE_WORDS`` words at least. A sentence about
      a privacy policy in a long paragraph is prose.
    """
    words = F.regexp_count(line, F.lit(rf"[^\x20\x09-\x0D]+"))
    marked = F.regexp_count(line, F.lit(r"[#*$%&|<>][\x20\x09-\x0D]|[#*$%&|<>]$|!!|://"))
    separators = F.regexp_count(line, F.lit(r" [|>»•·] "))
    known = F.lower(line)
    return (
        (marked * 5 >= F.greatest(words, F.lit(1)) * 2)
        | (separators >= 3) & (separators * 5 >= words)
        | known.rlike(rf"^{SPACE}*({'|'.join(NAVIGATION)}){SPACE}*$")
        | (F.regexp_count(known, F.lit("|".join(BOILERPLATE))) * PHRASE_WORDS >= F.greatest(words, F.lit(1)))
    )


def in_menu(i: Column) -> Column:
    """Whether line ``i`` is one of ``MENU_LINES`` or more labels in a row, in any language.

    The column ``labels`` tells which lines are labels: up to three words without a mark at the end.
    """
    runs = [[F.coalesce(F.get("labels", i - back + j), F.lit(False)) for j in range(MENU_LINES)] for back in range(MENU_LINES)]
    return reduce(or_, (reduce(and_, run) for run in runs))


def repeated_words(words: Column) -> dict[str, Column]:
    """Steps that count the words inside 3-word windows found twice or more; add them in order.

    Windows are sorted by hash within each row, equal neighbours give the repeated places, and
    each place covers the up to three words that the place before it does not.
    """
    n = F.size("_words")
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    mix = lambda a, b: F.xxhash64(a, b)
    pairs = F.zip_with(F.col("_hashes"), F.slice("_hashes", F.lit(2), n), mix)
    triples = F.slice(F.zip_with(pairs, F.slice("_hashes", F.lit(3), n), mix), F.lit(1), F.greatest(n - 2, F.lit(0)))
    windows = F.sort_array(F.transform(triples, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    both = F.zip_with(
        F.col("_windows"),
        F.slice("_windows", F.lit(2), n),
        lambda a, b: F.when(a["w"] == b["w"], F.array(a["i"], b["i"])),
    )
    places = F.sort_array(F.flatten(F.filter(both, lambda p: p.isNotNull())))
    earlier = F.slice(F.concat(F.array(F.lit(-3)), F.col("_places")), F.lit(1), F.size("_places"))
    covered = F.zip_with(F.col("_places"), earlier, lambda p, q: F.least(F.lit(3), p - q))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda total, c: total + c)
    return {"_hashes": hashed, "_windows": windows, "_places": places, "n_repeat_words": total}


def clean_lines(docs: DataFrame, min_words: int = 50, max_repeat: int = 50, min_left: int = 50) -> DataFrame:
    """Per document its counts, the text left by the line rules and whether it stays.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept`` and ``clean_text``. A document fails the base
    rules with fewer than ``min_words`` words or more than ``max_repeat`` percent of its words in
    repeated 3-word windows; it is rejected by the line rules if under ``min_left`` percent of its
    word characters are left. A null text counts as empty and is not kept. Repeated rows each get
    their row; other columns are left out.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("_text"))
    rows = rows.withColumns({"_words": word_array(F.col("_text")), "_lines": F.split("_text", "\n")})
    for name, column in repeated_words(F.col("_words")).items():
        rows = rows.withColumn(name, column)
        if name == "_windows":
            rows = rows.drop("_hashes")
    with_word = F.filter("_lines", lambda line: F.translate(line, SPACE_CHARS, "") != "")
    rows = rows.withColumn("labels", F.transform("_lines", lambda line: line.rlike(LABEL)))
    left = F.array_join(F.filter("_lines", lambda line, i: ~(in_menu(i) | line_fails(line))), "\n")
    chars = lambda column: F.length(F.translate(column, SPACE_CHARS, "")).cast("long")
    rows = rows.select(
        "doc_id",
        F.size("_words").cast("long").alias("n_words"),
        chars(F.col("_text")).alias("word_chars"),
        (F.length("_text") - F.length(F.translate(F.col("_text"), SYMBOLS, ""))).cast("long").alias("n_symbols"),
        with_word.alias("_with_word"),
        "n_repeat_words",
        left.alias("clean_text"),
    )
    base_failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat)
    enough = chars(F.col("clean_text")) * 100 >= F.col("word_chars") * min_left
    return rows.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("_with_word") - F.size(F.array_distinct("_with_word"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & enough).alias("kept"),
        "clean_text",
    )
