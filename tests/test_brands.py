"""Brand inference: every label, dictionary order, substring matches, fallback, null."""

from __future__ import annotations

import pytest

from reviewlens.functions.brands import (DEFAULT_DICTIONARY, brand_of, brand_of_titles, clean_dictionary_rows,
                                         matching_labels)

# Invented product titles, one per classification rule.
CASES = [
    ("联想(Lenovo)小新 Air", "联想"),
    ("DELL XPS 13", "戴尔"),
    ("华硕 ASUS 飞行堡垒", "华硕"),
    ("HP 暗影精灵", "惠普"),
    ("小米 Air 13.3", "小米"),
    ("Acer Swift 3", "宏碁"),
    ("MacBook Pro", "苹果"),
    ("HUAWEI MateBook", "华为"),
    ("Samsung 900X", "三星"),
    ("HASEE 战神", "神舟"),
    ("Dell sleeve fits Lenovo", "联想"),
    ("Apple touchpad", "惠普"),
    ("Xiaomi Air", "其他"),
    ("宏基 笔记本", "其他"),
    ("ThinkPad X1", "其他"),
    ("Racer 15", "宏碁"),
    ("pineapple case", "苹果"),
    ("Samsung or Huawei", "华为"),
    ("", "其他"),
    ("ＤＥＬＬ full width", "其他"),
    (None, None),
]


def python_brand(title, dictionary=DEFAULT_DICTIONARY, fallback="其他"):
    if title is None:
        return None
    low = title.lower()
    for label, aliases in dictionary:
        if any(a.lower() in low for a in aliases):
            return label
    return fallback


def test_classifier_cases(spark):
    df = spark.createDataFrame(CASES, "reference_name string, expected string")
    got = df.select("reference_name", "expected", brand_of("reference_name").alias("brand")).collect()
    for r in got:
        assert r["brand"] == r["expected"], r["reference_name"]


def test_python_reference_agrees_on_cases():
    for title, expected in CASES:
        assert python_brand(title) == expected


def test_matching_labels_keep_priority_order(spark):
    df = spark.createDataFrame([("Samsung or Huawei or lenovo",), ("nothing",), (None,)], "t string")
    rows = df.select(matching_labels("t").alias("l")).collect()
    assert rows[0]["l"] == ["联想", "华为", "三星"]
    assert rows[1]["l"] == []


def _aliases(spark):
    rows = [
        (1, "Lenovo", 1, "lenovo"), (1, "Lenovo", 2, "联想"), (1, "Lenovo", 3, "灵翼"),
        (2, "Dell", 1, "dell"), (2, "Dell", 1, "dell"),            # repeated entry
        (4, "HP", 1, " hp "),                                       # surrounding spaces
        (7, "Apple", 3, "MacBook"),                                 # mixed case
        (11, "Norvex", 1, "norvex"), (11, "Norvex", 3, "灵翼"),     # alias of two labels
        (13, "Aurelo", 2, None), (14, "墨岩", 2, ""),              # null and empty
    ]
    return spark.createDataFrame(rows, "label_rank int, label string, alias_rank int, alias string")


def test_clean_dictionary(spark):
    cleaned = {r["alias"]: (r["label_rank"], r["label"]) for r in clean_dictionary_rows(_aliases(spark)).collect()}
    assert cleaned["hp"] == (4, "HP")
    assert cleaned["macbook"] == (7, "Apple")
    assert cleaned["灵翼"] == (1, "Lenovo")
    assert "" not in cleaned and None not in cleaned
    assert len(cleaned) == 7


@pytest.mark.parametrize("more", [0, 5000])
def test_custom_dictionary_of_any_size(spark, more):
    titles = ["MacBook Air", "a hp thing", "HP", "灵翼 Norvex", "norvex", "xyz", "", None, "Dell lenovo"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "i int, reference_name string")
    others = spark.range(more).selectExpr("cast(100 + id as int)", "'Other'", "1", "concat('made-up maker ', id)")
    out = brand_of_titles(df, "reference_name", _aliases(spark).union(others))
    got = {r["i"]: r["brand"] for r in out.collect()}
    dictionary = [("Lenovo", ["lenovo", "联想", "灵翼"]), ("Dell", ["dell"]), ("HP", ["hp"]),
                  ("Apple", ["macbook"]), ("Norvex", ["norvex"])]
    for i, t in enumerate(titles):
        assert got[i] == python_brand(t, dictionary), t


def test_brand_of_has_no_python(spark):
    df = spark.createDataFrame([("x",)], "reference_name string").select(brand_of("reference_name"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_long_titles_and_aliases_of_many_lengths(spark):
    """Invented aliases of a hundred lengths, and a title of 100,000 characters that holds one of them at its end."""
    aliases = [(k, f"b{k}", 1, "".join(chr(97 + (k * j + j // 5) % 23) for j in range(k))) for k in range(1, 101)]
    rows = spark.createDataFrame([*aliases, (200, "b200", 1, "\U0001f600x")], "label_rank int, label string, alias_rank int, alias string")
    titles = ["~" * 100_000 + aliases[70][3].upper(), "~" + aliases[99][3][1:], "\U0001f600X", "\U0001f600", "", None]
    got = {r["t"]: r["brand"] for r in brand_of_titles(spark.createDataFrame([(t,) for t in titles], "t string"), "t", rows).collect()}
    expected = {t: None if t is None else next((label for _, label, _, alias in [*aliases, (200, "b200", 1, "\U0001f600x")] if alias in t.lower()), "其他") for t in titles}
    assert got == expected
