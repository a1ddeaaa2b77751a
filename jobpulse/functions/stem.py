"""English stemming (the Snowball "Porter2" algorithm) as a Spark column expression.

Hashtags are folded onto stems so that ``#Nursing``, ``#nurse`` and ``#Nurses`` meet the same
category term.  The whole algorithm is written with built-in functions, so it runs inside the
JVM on every executor and needs no Python worker.  It costs tens of microseconds per word, so
jobs apply it to the distinct tags of their input and join the stems back.

Each step binds its input once with :func:`_let` (a one-element ``transform``); without that,
Catalyst would inline the growing word expression into every use of it and the plan would grow
exponentially with the number of steps.  Binding through a lambda also makes ``stem`` usable
inside other higher-order functions, e.g. ``F.transform(tags, stem)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole words the algorithm maps directly (Snowball English "exceptional forms").
EXCEPTIONAL_FORMS = {
    "skis": "ski", "skies": "sky", "dying": "die", "lying": "lie", "tying": "tie", "idly": "idl",
    "gently": "gentl", "ugly": "ugli", "early": "earli", "only": "onli", "singly": "singl",
    "sky": "sky", "news": "news", "howe": "howe", "atlas": "atlas", "cosmos": "cosmos",
    "bias": "bias", "andes": "andes",
}
# Words left as they are once step 1a has run.
INVARIANT_AFTER_1A = ("inning", "outing", "canning", "herring", "earring", "proceed", "exceed",
                      "succeed")
# Prefixes after which region R1 starts.
R1_PREFIXES = ("gener", "commun", "arsen")

# Step 2 suffixes and their replacements (applied in R1); "ogi" needs a preceding l and "li" a
# valid li-ending.
STEP2 = {
    "tional": "tion", "enci": "ence", "anci": "ance", "abli": "able", "entli": "ent",
    "izer": "ize", "ization": "ize", "ational": "ate", "ation": "ate", "ator": "ate",
    "alism": "al", "aliti": "al", "alli": "al", "fulness": "ful", "ousli": "ous",
    "ousness": "ous", "iveness": "ive", "iviti": "ive", "biliti": "ble", "bli": "ble",
    "ogi": "og", "fulli": "ful", "lessli": "less", "li": "",
}
# Step 3 suffixes and their replacements (applied in R1; "ative" only in R2).
STEP3 = {
    "tional": "tion", "ational": "ate", "alize": "al", "icate": "ic", "iciti": "ic",
    "ical": "ic", "ful": "", "ness": "", "ative": "",
}
# Step 4 suffixes, deleted in R2 ("ion" only after s or t).
STEP4 = ("al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ism",
         "ate", "iti", "ous", "ive", "ize", "ion")

_REGION = "(?>gener|commun|arsen|[^aeiouy]*[aeiouy]+[^aeiouy])"
_DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _longest_suffix(w: Column, suffixes) -> Column:
    """The longest of ``suffixes`` that ends ``w``, or "": a CASE over ``endswith`` tests,
    longest first.  ``endswith`` works on Spark's UTF-8 bytes directly, unlike a regex."""
    ordered = sorted(suffixes, key=lambda x: (-len(x), x))
    found = F.when(w.endswith(ordered[0]), F.lit(ordered[0]))
    for suffix in ordered[1:]:
        found = found.when(w.endswith(suffix), F.lit(suffix))
    return found.otherwise(F.lit(""))


def _ends_with_any(c: Column, endings) -> Column:
    cond = F.lit(False)
    for e in endings:
        cond = cond | c.endswith(e)
    return cond


def _has_vowel(c: Column) -> Column:
    return F.length(F.translate(c, "aeiouy", "")) < F.length(c)


def _char(c: Column, from_end: int) -> Column:
    """The character ``from_end`` places before the end (1 = last); "" when out of range."""
    return F.substr(c, F.length(c) - (from_end - 1), F.lit(1))


def _short_syllable_end(c: Column) -> Column:
    """The word ends in a short syllable: vowel then non-vowel as the whole word, or
    non-vowel, vowel, then a non-vowel other than w, x or Y."""
    vowels = list("aeiouy")
    n = F.length(c)
    two = (n == 2) & _char(c, 2).isin(vowels) & ~_char(c, 1).isin(vowels)
    three = ((n >= 3) & ~_char(c, 3).isin(vowels) & _char(c, 2).isin(vowels)
             & ~_char(c, 1).isin(vowels + ["w", "x", "Y"]))
    return two | three


def _state(word: Column, p1: Column, p2: Column, keep: Column) -> Column:
    return F.struct(word.alias("w"), p1.alias("p1"), p2.alias("p2"), keep.alias("keep"))


def _suffix_step(state: Column, suffixes, rewrite) -> Column:
    """Find the longest of ``suffixes`` ending the word and let ``rewrite`` decide the new word.

    ``rewrite(w, pre, suf, p1, p2)`` gets the word, the part before the suffix and the suffix
    (empty when none matched).
    """

    def bind_suffix(s: Column) -> Column:
        found = F.struct(s["w"].alias("w"), s["p1"].alias("p1"), s["p2"].alias("p2"),
                         s["keep"].alias("keep"),
                         _longest_suffix(s["w"], suffixes).alias("suf"))

        def apply(t: Column) -> Column:
            w, suf = t["w"], t["suf"]
            pre = F.left(w, F.length(w) - F.length(suf))
            new = F.when(t["keep"], w).otherwise(rewrite(w, pre, suf, t["p1"], t["p2"]))
            return _state(new, t["p1"], t["p2"], t["keep"])

        return _let(found, apply)

    return _let(state, bind_suffix)


def _map_lookup(mapping: dict, key: Column) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.element_at(F.create_map(*pairs), key)


def _step0(w, pre, suf, p1, p2):
    return pre


def _step1a(w, pre, suf, p1, p2):
    return (F.when(suf == "sses", F.concat(pre, F.lit("ss")))
            .when(suf.isin("ied", "ies"),
                  F.when(F.length(w) > 4, F.concat(pre, F.lit("i")))
                  .otherwise(F.concat(pre, F.lit("ie"))))
            .when((suf == "s") & _has_vowel(F.left(w, F.length(w) - 2)), pre)
            .otherwise(w))


def _step1b(w, pre, suf, p1, p2):
    restored = (F.when(_ends_with_any(pre, ("at", "bl", "iz")), F.concat(pre, F.lit("e")))
                .when(F.right(pre, F.lit(2)).isin(*_DOUBLES), F.left(pre, F.length(pre) - 1))
                .when((p1 >= F.length(pre)) & _short_syllable_end(pre),
                      F.concat(pre, F.lit("e")))
                .otherwise(pre))
    return (F.when(suf.isin("eed", "eedly"),
                   F.when(F.length(pre) >= p1, F.concat(pre, F.lit("ee"))).otherwise(w))
            .when(suf.isin("ed", "edly", "ing", "ingly") & _has_vowel(pre), restored)
            .otherwise(w))


def _step2(w, pre, suf, p1, p2):
    allowed = ((suf != "") & (F.length(pre) >= p1)
               & ((suf != "ogi") | pre.endswith("l"))
               & ((suf != "li") | F.right(pre, F.lit(1)).isin(*"cdeghkmnrt")))
    return F.when(allowed, F.concat(pre, _map_lookup(STEP2, suf))).otherwise(w)


def _step3(w, pre, suf, p1, p2):
    allowed = ((suf != "") & (F.length(pre) >= p1)
               & ((suf != "ative") | (F.length(pre) >= p2)))
    return F.when(allowed, F.concat(pre, _map_lookup(STEP3, suf))).otherwise(w)


def _step4(w, pre, suf, p1, p2):
    allowed = ((suf != "") & (F.length(pre) >= p2)
               & ((suf != "ion") | _ends_with_any(pre, ("s", "t"))))
    return F.when(allowed, pre).otherwise(w)


def _step5(w, pre, suf, p1, p2):
    drop_e = (suf == "e") & ((F.length(pre) >= p2)
                             | ((F.length(pre) >= p1) & ~_short_syllable_end(pre)))
    drop_l = (suf == "l") & (F.length(pre) >= p2) & pre.endswith("l")
    return F.when(drop_e | drop_l, pre).otherwise(w)


def _step1c(state: Column) -> Column:
    def apply(s: Column) -> Column:
        w = s["w"]
        ends_y = ((F.length(w) >= 3) & _char(w, 1).isin("y", "Y")
                  & ~_char(w, 2).isin(*"aeiouy"))
        new = F.when(~s["keep"] & ends_y,
                     F.concat(F.left(w, F.length(w) - 1), F.lit("i"))).otherwise(w)
        return _state(new, s["p1"], s["p2"], s["keep"])

    return _let(state, apply)


def _regions(word: Column) -> Column:
    def apply(w: Column) -> Column:
        r1 = F.length(F.regexp_extract(w, "^(" + _REGION + ")", 1))
        r2 = F.length(F.regexp_extract(w, "^(" + _REGION + "[^aeiouy]*[aeiouy]+[^aeiouy])", 1))
        n = F.length(w)
        return _state(w, F.when(r1 > 0, r1).otherwise(n), F.when(r2 > 0, r2).otherwise(n),
                      F.lit(False))

    return _let(word, apply)


def _freeze_invariants(state: Column) -> Column:
    def apply(s: Column) -> Column:
        return _state(s["w"], s["p1"], s["p2"], s["keep"] | s["w"].isin(*INVARIANT_AFTER_1A))

    return _let(state, apply)


def stem(word: Column) -> Column:
    """Porter2 stem of a lower-case English word; null stays null.

    Words of one or two letters are returned unchanged, as are the algorithm's exceptional
    forms (mapped directly).  The expression only uses built-in functions.
    """

    def full(w: Column) -> Column:
        # The regex passes only run on the few words holding an apostrophe or a y.
        unquoted = F.when(w.startswith("'"), F.substr(w, F.lit(2))).otherwise(w)
        marked = F.when(w.contains("y"), F.regexp_replace(F.regexp_replace(unquoted, "^y", "Y"),
                                                          "([aeiouy])y", "$1Y")).otherwise(unquoted)
        state = _regions(marked)
        state = _suffix_step(state, ("'s'", "'s", "'"), _step0)
        state = _suffix_step(state, ("sses", "ied", "ies", "us", "ss", "s"), _step1a)
        state = _freeze_invariants(state)
        state = _suffix_step(state, ("eedly", "eed", "ingly", "edly", "ing", "ed"), _step1b)
        state = _step1c(state)
        state = _suffix_step(state, tuple(STEP2), _step2)
        state = _suffix_step(state, tuple(STEP3), _step3)
        state = _suffix_step(state, STEP4, _step4)
        state = _suffix_step(state, ("e", "l"), _step5)
        return F.translate(state["w"], "Y", "y")

    def choose(w: Column) -> Column:
        return (F.when(w.isin(*EXCEPTIONAL_FORMS), _map_lookup(EXCEPTIONAL_FORMS, w))
                .when(F.length(w) <= 2, w)
                .otherwise(full(w)))

    return _let(word, choose)
