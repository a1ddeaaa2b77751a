"""Text rules: states, URL and location removal, hashtags, keyword match and stemming."""

import random

import pytest
from pyspark.sql import functions as F

import porter2_plain
from jobpulse.functions.stem import stem
from jobpulse.functions.text import clean_text, hashtags, mentions_keyword, state_of

CODES = ["AK", "AL", "AR", "AZ", "CA", "CO", "CT", "DE", "FL", "GA", "HI", "IA", "ID", "IL", "IN",
         "KS", "KY", "LA", "MA", "MD", "ME", "MI", "MN", "MO", "MS", "MT", "NC", "ND", "NE", "NH",
         "NJ", "NM", "NV", "NY", "OH", "OK", "OR", "PA", "RI", "SC", "SD", "TN", "TX", "UT", "VA",
         "VT", "WA", "WI", "WV", "WY"]

# (text, state, tags); made-up post texts covering the dirty cases of the feed.
CASES = [
    ("#Hiring in #Houston, TX #Nursing #Jobs https://t.co/x1", "TX", ["hiring", "nursing", "jobs"]),
    ("Moving from NY to CA #Sales", "CA", ["sales"]),
    ("APPLY IN PERSON #Retail", "IN", ["retail"]),
    ("job in Washington, DC #IT", None, ["it"]),
    ("#Austin, tx #job", None, ["austin", "job"]),
    ("#San Jose, CA #Driver", "CA", ["san", "driver"]),
    ("#Houston,TX #RN", "TX", ["houstontx", "rn"]),
    ("#Sales #sales #B2B!", None, ["sales", "sales", "b2b"]),
    ("(#Retail) #a#b # #!!", None, ["ab"]),
    ("see http://x.co/OR/1 #CDL", "OR", ["cdl"]),
    ("http://x.co/a\n#Retail #Sales", None, ["sales"]),
    ("#httpd #Café #part_time", None, ["caf", "part_time"]),
    ("#IT #Sales", None, ["it", "sales"]),
    ("＃Retail #Sales", None, ["sales"]),
    ("#Port Elmwood, OH #Chef", "OH", ["port", "chef"]),
    ("", None, []),
    (None, None, []),
]


def test_states_and_tags(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(CASES)], "i int, text string")
    out = {r.i: r for r in df.select("i", state_of(F.col("text"), CODES).alias("state"),
                                      hashtags(clean_text(F.col("text"), CODES)).alias("tags"))
           .collect()}
    for i, (text, state, tags) in enumerate(CASES):
        assert out[i].state == state, text
        assert list(out[i].tags) == tags, text


@pytest.mark.parametrize("text,hit", [
    ("#job fair", True), ("JOB", True), ("job-seekers welcome", True), ("great job.", True),
    ("jobs", False), ("jobseekers", False), ("blowjob", False), ("job_board", False),
    ("", False), (None, False), ("Job", True), ("x JoB y", True),
])
def test_keyword(spark, text, hit):
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(mentions_keyword(F.col("text")).alias("m")).first().m is hit


SAMPLE_STEMS = {
    "nursing": "nurs", "pharmacy": "pharmaci", "hiring": "hire", "jobs": "job",
    "healthcare": "healthcar", "hospitality": "hospit", "transportation": "transport",
    "consolingly": "consol", "knackeries": "knackeri", "knives": "knive",
    "conspicuously": "conspicu", "constancy": "constanc", "generously": "generous",
    "skies": "sky", "proceed": "proceed", "innings": "inning", "a": "a", "by": "by",
}


def test_stem_sample(spark):
    df = spark.createDataFrame([(w,) for w in SAMPLE_STEMS], "w string")
    got = dict(df.select("w", stem(F.col("w"))).collect())
    assert got == SAMPLE_STEMS


def test_stem_matches_plain_python(spark):
    rng = random.Random(11)
    letters = "aeiouybcdlmnrstgy"
    ends = ["ing", "ed", "ly", "ational", "ization", "fulness", "ness", "ement", "ies", "sses",
            "eed", "ingly", "ogi", "li", "bli", "alli", "ative", "ical", "ion", "e", "l", "y", "s"]
    words = {"".join(rng.choice(letters) for _ in range(rng.randint(1, 9))) + rng.choice(ends)
             for _ in range(1500)}
    words |= {"".join(rng.choice(letters) for _ in range(rng.randint(1, 10))) for _ in range(1500)}
    df = spark.createDataFrame([(w,) for w in sorted(words)], "w string")
    got = dict(df.select("w", stem(F.col("w"))).collect())
    assert {w: got[w] for w in words} == {w: porter2_plain.stem(w) for w in words}


def test_stem_null(spark):
    df = spark.createDataFrame([(None,)], "w string")
    assert df.select(stem(F.col("w")).alias("s")).first().s is None
