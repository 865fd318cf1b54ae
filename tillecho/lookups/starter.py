"""A small English lexicon and name dictionary for getting started. Use larger ones in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillecho.functions.constants import constant_table

# Customer service vocabulary keyed by (kind, weight). Weights are in hundredths.
WORDS = {
    (
        "polar",
        100,
    ): "amazing awesome best brilliant excellent fantastic outstanding perfect superb wonderful",
    ("polar", 70): "delighted grateful great happy impressed love loved lovely pleased",
    (
        "polar",
        40,
    ): "easy fast fixed friendly glad good helpful nice polite reliable smooth thank thanks",
    ("polar", 20): "decent fair fine handy solid sorted tidy",
    ("polar", -20): "confused confusing dull expensive issue problem waiting",
    (
        "polar",
        -40,
    ): "annoying cancelled delayed late lost missing overcharged poor slow stuck wrong",
    ("polar", -70): (
        "angry bad broken damaged disappointed disappointing fail failed faulty frustrated frustrating "
        "rude shoddy unhappy unhelpful unreliable upset worse"
    ),
    ("polar", -100): (
        "appalling awful disgraceful disgusting dreadful furious hate horrible pathetic scam terrible "
        "unacceptable useless worst"
    ),
    ("intensifier", 200): "absolutely completely extremely totally utterly",
    ("intensifier", 150): "really so super very",
    ("intensifier", 50): "fairly slightly somewhat",
    (
        "negator",
        -50,
    ): "aren't can't cannot didn't doesn't don't hardly isn't never no not wasn't won't",
}

# Common first names in English-speaking countries, keyed by gender class.
NAMES = {
    "female": (
        "Alice Amanda Amy Angela Ann Anna Barbara Betty Brenda Carol Catherine Christina Christine Claire "
        "Cynthia Deborah Diana Donna Dorothy Elizabeth Emily Emma Grace Hannah Helen Jane Janet Jennifer "
        "Jessica Julia Julie Karen Katherine Laura Linda Lisa Margaret Maria Mary Melissa Michelle Nancy "
        "Natalie Nicole Olivia Pamela Patricia Rachel Rebecca Ruth Sandra Sarah Sharon Sophie Susan Victoria"
    ),
    "mostly_female": "Ashley Dana Kelly Kim Leslie Lindsay Shannon Tracy",
    "male": (
        "Aaron Adam Alan Andrew Anthony Arthur Benjamin Bill Brian Carl Carlos Charles Christopher Daniel "
        "David Dennis Edward Eric Frank Gary George Greg Henry Jack James Jason Jeffrey John Jonathan Joseph "
        "Keith Kenneth Kevin Luke Mark Matthew Michael Nathan Patrick Paul Peter Richard Robert Ryan Scott "
        "Sean Stephen Steven Thomas Timothy William"
    ),
    "mostly_male": "Alex Chris Jesse Lee Sam Terry",
    "ambiguous": "Casey Jamie Jordan Morgan Pat Riley Robin Taylor",
}


def starter_lexicon(spark: SparkSession) -> DataFrame:
    """Return `WORDS` as a lookup table for `SentimentScorer`."""
    rows = [
        {"word": word, "kind": kind, "weight": weight}
        for (kind, weight), words in WORDS.items()
        for word in words.split()
    ]
    return constant_table(spark, rows, "word string, kind string, weight int")


def starter_names(spark: SparkSession) -> DataFrame:
    """Return `NAMES` as a lookup table for `with_gender`."""
    rows = [
        {"first_name": name, "name_class": name_class}
        for name_class, names in NAMES.items()
        for name in names.split()
    ]
    return constant_table(spark, rows, "first_name string, name_class string")
