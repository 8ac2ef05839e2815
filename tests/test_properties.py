"""Properties: the word rule against a plain-Python statement of it, idempotent
cleaning and upserts, and results that do not depend on the partition count."""

from __future__ import annotations

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st

from commerce_marts.functions import columns as C
from commerce_marts.plans.silver import clean_customers
from commerce_marts.sources.tables import RawTables


def is_word_char(ch: str) -> bool:
    return unicodedata.category(ch)[0] in ("L", "N")


def title_case_rule(text: str) -> str:
    """First letter of each word upper, the rest lower; a word starts after any
    character that is not a letter or digit."""
    out, start = [], True
    for ch in text:
        out.append(ch.upper() if start else ch.lower())
        start = not is_word_char(ch)
    return "".join(out)


CITY_CHARS = st.sampled_from(list("abcxyzABCXYZ019 -'.\tãéçÕ"))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(CITY_CHARS, max_size=12), min_size=1, max_size=20))
def test_title_case_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.t for r in df.select(C.title_case("v").alias("t")).collect()]
    assert got == [title_case_rule(v) for v in values]


def test_cleaning_is_idempotent(spark, sf0001):
    raw = RawTables(spark, sf0001)
    once = clean_customers(raw.dim_customer)
    twice = clean_customers(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)
