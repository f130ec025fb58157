"""Text cleaning: hand-traced examples, deliberate fixes, laws and plan shape."""

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forumtone.functions import text as T

# (input, parsed, unigrams, bigrams, trigrams): made-up comment bodies for the test,
# with outputs traced by hand from the cleaning rules.
EXAMPLES = [
    ("I can't go, sir. You see?", "i can't go , sir . you see ?", "i can't go sir you see",
     "i_can't can't_go you_see", "i_can't_go"),
    ("[Let](https://example.org/x). it go", "let it go", "let it go", "let_it it_go", "let_it_go"),
    ("http://example.org", "", "", "", ""),
    ("salt &amp; pepper", "salt pepper", "salt pepper", "salt_pepper", ""),
    ("&amp;gt; ok", "gt ; ok", "gt ok", "", ""),
    ("They were well, Bob's dog isnt", "they we're we'll , bobs dog isn't", "they we're we'll bobs dog isn't",
     "they_we're we're_we'll bobs_dog dog_isn't", "they_we're_we'll bobs_dog_isn't"),
    ("up 3.5 in the U.S. today", "up 3.5 in the u.s . today", "up 3.5 in the u.s today", "in_the the_u.s", "in_the_u.s"),
    ("one two\nthree", "one two three", "one two three", "one_two two_three", "one_two_three"),
    ("only $50 (anti-tax)!!", "only 50 anti-tax ! !", "only 50 anti-tax", "only_50 50_anti-tax", "only_50_anti-tax"),
    ("foo\\nbar", "foobar", "foobar", "", ""),
    # Deliberately different from a naive cleaner: accents kept, lone
    # apostrophes dropped, one space between lines, commas inside numbers kept.
    ("un été chaud", "un été chaud", "un été chaud", "un_été été_chaud", "un_été_chaud"),
    ("dogs' bowls", "dogs bowls", "dogs bowls", "dogs_bowls", ""),
    ("I\nagree", "i agree", "i agree", "i_agree", ""),
    ("pay 1,000 now", "pay 1,000 now", "pay 1,000 now", "", ""),
    ("", "", "", "", ""),
]


def _split(s):
    return s.split(" ") if s else []


words = st.lists(
    st.sampled_from(["a", "bb", "Dont", "x.y", "3.5", ",", ".", "!", "été", "1,000", "it's", "'", "_", "z9"]),
    max_size=25,
)


def test_lower_case_path_equals_lowering_the_normalized_tokens(spark):
    # A made-up dictionary with a capitalised spelling, to compare both paths.
    mapping = T.contraction_map_sql(["O'Neil's", "don't", "y'all"])
    df = spark.createDataFrame([(["ONeils", "Dont", "YALL", "x'y", "'", "Été"],)], "tokens array<string>")
    row = df.select(
        F.expr(T.lower_tokens_sql(T.normalize_contractions_sql("tokens", mapping))).alias("a"),
        F.expr(T.lower_normalized_sql("tokens", mapping)).alias("b"),
    ).first()
    assert row["a"] == row["b"] == ["o'neil's", "don't", "y'all", "xy", "été"]


def test_contractions_are_looked_up_only_for_words_of_the_dictionary(spark):
    spellings = ["can't", "don't", "isn't", "won't", "you're", "they're", "we've", "I'm", "it's", "that's", "let's", "aren't"]
    mapping = T.contraction_map_sql(spellings)
    df = spark.createDataFrame([("Dont say CANT , some word is 'isnt' and it's Élan .",)], "body string")
    out = df.select(F.expr(T.lower_normalized_tokens_sql("`body`", mapping)).alias("x"))
    assert out.first()["x"] == ["don't", "say", "can't", ",", "some", "word", "is", "isn't", "and", "it's", "élan", "."]
    # A set of the keys, so that other words don't go through the map key by key.
    assert "INSET" in out._jdf.queryExecution().optimizedPlan().toString()
