"""Brand inference from product titles with an ordered keyword dictionary.

A title is lower-cased and tested against each label's aliases in dictionary
order; the first label with an alias that is a substring of the title wins.
Order matters more than position in the title: "Dell sleeve fits Lenovo" is
Lenovo because Lenovo is listed first, and "Apple touchpad" is HP because
"touchpad" contains "hp". There are no word boundaries and no width or space
folding. A null title gives a null brand; a title matching nothing gets the
fallback label.

Everything here builds plain Catalyst expressions (``CASE WHEN`` over
``contains``), so classification runs inside whole-stage codegen with no
Python in the row path.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.session import checkpoint_root

# The built-in dictionary, in priority order: (label, aliases). The label is
# also the first alias of its group. Labels, aliases and their order are
# part of every brand result, so they stay exactly as listed.
DEFAULT_DICTIONARY: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("联想", ("联想", "lenovo")),
    ("戴尔", ("戴尔", "dell")),
    ("华硕", ("华硕", "asus")),
    ("惠普", ("惠普", "hp")),
    ("小米", ("小米",)),
    ("宏碁", ("宏碁", "acer")),
    ("苹果", ("苹果", "apple", "macbook")),
    ("华为", ("华为", "huawei")),
    ("三星", ("三星", "samsung")),
    ("神舟", ("神舟", "hasee")),
)

# Label for a non-null title that matches no alias ("other").
FALLBACK_LABEL = "其他"

Dictionary = Sequence[tuple[str, Sequence[str]]]

# Characters in the grams that aliases are looked up by.
GRAM = 3

# A caller's title that many rows share is spread over so many join keys.
SALTS = 16


def _as_column(title: Column | str) -> Column:
    return F.col(title) if isinstance(title, str) else title


def brand_of(title: Column | str, dictionary: Dictionary = DEFAULT_DICTIONARY,
             fallback: str = FALLBACK_LABEL) -> Column:
    """Column with the first label whose alias occurs in ``lower(title)``."""
    title = _as_column(title)
    lowered = F.lower(title)
    expr = None
    for label, aliases in dictionary:
        cond = None
        for alias in aliases:
            hit = lowered.contains(F.lit(alias.lower()))
            cond = hit if cond is None else (cond | hit)
        if cond is None:
            continue
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.when(title.isNotNull(), F.lit(fallback))
    return F.when(title.isNull(), F.lit(None).cast("string")).otherwise(
        expr.otherwise(F.lit(fallback)))


def matching_labels(title: Column | str, dictionary: Dictionary = DEFAULT_DICTIONARY) -> Column:
    """Array of every label with an alias in ``lower(title)``, in priority order."""
    lowered = F.lower(_as_column(title))
    per_label = []
    for label, aliases in dictionary:
        cond = None
        for alias in aliases:
            hit = lowered.contains(F.lit(alias.lower()))
            cond = hit if cond is None else (cond | hit)
        if cond is not None:
            per_label.append(F.when(cond, F.lit(label)))
    if not per_label:
        return F.array().cast("array<string>")
    return F.filter(F.array(*per_label), lambda x: x.isNotNull())


def clean_dictionary_rows(aliases: DataFrame) -> DataFrame:
    """Normalise a caller-supplied ``(label_rank, label, alias_rank, alias)`` table.

    Aliases are trimmed of white space and lower-cased; null and empty
    aliases are dropped; repeated entries collapse; an alias listed under
    several labels is kept only for the label with the smallest rank (then
    the smallest label, should two labels share a rank). ``alias_rank``
    plays no part.
    """
    cleaned = (aliases
               .select(F.col("label_rank").cast("int").alias("label_rank"),
                       F.col("label"),
                       F.lower(F.regexp_replace(F.col("alias"), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", ""))
                       .alias("alias"))
               .where(F.col("alias").isNotNull() & (F.length("alias") > 0)))
    best = cleaned.groupBy("alias").agg(
        F.min(F.struct("label_rank", "label")).alias("best"))
    return best.select(F.col("best.label_rank").alias("label_rank"),
                       F.col("best.label").alias("label"), "alias")


@dataclass(frozen=True)
class LoadedDictionary:
    """A cleaned and indexed dictionary table, kept in the checkpoint folder."""

    rows: DataFrame


def load_dictionary(aliases: DataFrame) -> LoadedDictionary:
    """Clean and index a caller's dictionary table once, for any number of classifications."""
    checkpoint_root(aliases.sparkSession)
    return LoadedDictionary(indexed(clean_dictionary_rows(aliases)).checkpoint())


def _grams(text: Column | str, length: int) -> Column:
    """All substrings of so many characters, found in one pass over the text."""
    return F.regexp_extract_all(_as_column(text), F.lit(f"(?s)(?=(.{{{length}}}))"), F.lit(1))


def indexed(aliases: DataFrame) -> DataFrame:
    """``aliases`` with the ``_gram`` that each is looked up by: of its grams, the one in the fewest aliases."""
    alias = aliases.select("alias").distinct()
    grams = F.when(F.length("alias") > GRAM, F.array_distinct(_grams("alias", GRAM))).otherwise(F.array("alias"))
    pieces = alias.select("alias", F.explode(grams).alias("_gram"))
    common = pieces.groupBy("_gram").agg(F.count(F.lit(1)).alias("_n"))
    rarest = pieces.join(common, "_gram").groupBy("alias").agg(F.min(F.struct("_n", "_gram")).alias("_best"))
    return aliases.join(rarest.select("alias", F.col("_best._gram").alias("_gram")), "alias")


def occurrences(texts: DataFrame, text: str, aliases: DataFrame) -> DataFrame:
    """Every distinct ``text`` with each of the ``indexed`` aliases that it holds.

    Short grams of the texts are joined to those of the aliases by equality, and only
    what they bring together is searched. So the cost grows with the length of a text,
    whatever lengths the aliases have.
    """
    distinct = texts.select(text).where(F.col(text).isNotNull()).distinct().withColumn("_text", F.xxhash64(text))
    grams = F.array_distinct(F.concat(*[_grams(text, n) for n in range(1, GRAM + 1)]))
    found = distinct.select("_text", F.explode(grams).alias("_gram")).join(aliases, "_gram").drop("_gram").distinct()
    return distinct.join(found, "_text").where(F.col(text).contains(F.col("alias"))).drop("_text")


def brand_of_titles(titles: DataFrame, title_col: str, aliases: DataFrame | LoadedDictionary,
                    fallback: str = FALLBACK_LABEL) -> DataFrame:
    """Add a ``brand`` column to ``titles`` using a dictionary table of any size.

    Distinct titles are looked up in an index of the aliases: never a cross join, and
    nothing of the dictionary reaches the driver.
    """
    dictionary = aliases if isinstance(aliases, LoadedDictionary) else load_dictionary(aliases)
    lowered = titles.select(F.lower(title_col).alias("_low"))
    hits = (occurrences(lowered, "_low", dictionary.rows).groupBy("_low").agg(F.min(F.struct("label_rank", "label")).alias("_best"))
            .select("_low", F.col("_best.label").alias("_label"), F.explode(F.array(*[F.lit(k) for k in range(SALTS)])).alias("_salt")))
    # Any salt finds the same label, so it may differ when a task runs again.
    own = titles.withColumn("_own", F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)).cast("int"))
    out = own.join(hits, (F.lower(title_col) == F.col("_low")) & (F.col("_own") == F.col("_salt")), "left")
    brand = F.when(F.col(title_col).isNotNull(), F.coalesce("_label", F.lit(fallback)))
    return out.withColumn("brand", brand).drop("_low", "_label", "_salt", "_own")


def labels_in(dictionary: Dictionary = DEFAULT_DICTIONARY, fallback: str = FALLBACK_LABEL) -> list[str]:
    """All labels a dictionary can produce, fallback last."""
    return [label for label, _ in dictionary] + [fallback]
