"""A plain-Python Porter2 stemmer, written step by step, used only to check the Spark expression."""

import re

VOWELS = set("aeiouy")
DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
LI_ENDINGS = set("cdeghkmnrt")
EXCEPTIONS = {
    "skis": "ski", "skies": "sky", "dying": "die", "lying": "lie", "tying": "tie", "idly": "idl",
    "gently": "gentl", "ugly": "ugli", "early": "earli", "only": "onli", "singly": "singl",
    "sky": "sky", "news": "news", "howe": "howe", "atlas": "atlas", "cosmos": "cosmos",
    "bias": "bias", "andes": "andes",
}
AFTER_1A = {"inning", "outing", "canning", "herring", "earring", "proceed", "exceed", "succeed"}


def _is_vowel(ch):
    return ch in VOWELS


def _region_start(word, start):
    i = start
    while i < len(word) and not _is_vowel(word[i]):
        i += 1
    while i < len(word) and _is_vowel(word[i]):
        i += 1
    if i < len(word):
        return i + 1
    return len(word)


def _short_syllable_end(w):
    if len(w) == 2:
        return _is_vowel(w[0]) and not _is_vowel(w[1])
    if len(w) >= 3:
        return (not _is_vowel(w[-3]) and _is_vowel(w[-2]) and not _is_vowel(w[-1])
                and w[-1] not in "wxY")
    return False


def _longest(word, suffixes):
    best = ""
    for s in suffixes:
        if word.endswith(s) and len(s) > len(best):
            best = s
    return best


def stem(word):
    if word in EXCEPTIONS:
        return EXCEPTIONS[word]
    if len(word) <= 2:
        return word
    w = word[1:] if word.startswith("'") else word
    chars = list(w)
    for i, ch in enumerate(chars):
        if ch == "y" and (i == 0 or chars[i - 1] in VOWELS):
            chars[i] = "Y"
    w = "".join(chars)
    for p in ("gener", "commun", "arsen"):
        if w.startswith(p):
            p1 = len(p)
            break
    else:
        p1 = _region_start(w, 0)
    p2 = _region_start(w, p1) if p1 < len(w) else len(w)

    suf = _longest(w, ("'s'", "'s", "'"))
    if suf:
        w = w[: -len(suf)]

    suf = _longest(w, ("sses", "ied", "ies", "us", "ss", "s"))
    if suf == "sses":
        w = w[:-2]
    elif suf in ("ied", "ies"):
        w = w[:-3] + ("i" if len(w) > 4 else "ie")
    elif suf == "s":
        if any(_is_vowel(c) for c in w[:-2]):
            w = w[:-1]
    if w in AFTER_1A:
        return w.replace("Y", "y")

    suf = _longest(w, ("eed", "eedly", "ed", "edly", "ing", "ingly"))
    if suf in ("eed", "eedly"):
        if len(w) - len(suf) >= p1:
            w = w[: -len(suf)] + "ee"
    elif suf:
        pre = w[: -len(suf)]
        if any(_is_vowel(c) for c in pre):
            w = pre
            if w.endswith(("at", "bl", "iz")):
                w += "e"
            elif w.endswith(DOUBLES):
                w = w[:-1]
            elif p1 >= len(w) and _short_syllable_end(w):
                w += "e"

    if len(w) > 2 and w[-1] in "yY" and not _is_vowel(w[-2]):
        w = w[:-1] + "i"

    step2 = {
        "tional": "tion", "enci": "ence", "anci": "ance", "abli": "able", "entli": "ent",
        "izer": "ize", "ization": "ize", "ational": "ate", "ation": "ate", "ator": "ate",
        "alism": "al", "aliti": "al", "alli": "al", "fulness": "ful", "ousli": "ous",
        "ousness": "ous", "iveness": "ive", "iviti": "ive", "biliti": "ble", "bli": "ble",
        "ogi": "og", "fulli": "ful", "lessli": "less", "li": "",
    }
    suf = _longest(w, step2)
    if suf and len(w) - len(suf) >= p1:
        pre = w[: -len(suf)]
        if suf == "ogi":
            if pre.endswith("l"):
                w = pre + "og"
        elif suf == "li":
            if pre and pre[-1] in LI_ENDINGS:
                w = pre
        else:
            w = pre + step2[suf]

    step3 = {"tional": "tion", "ational": "ate", "alize": "al", "icate": "ic", "iciti": "ic",
             "ical": "ic", "ful": "", "ness": "", "ative": ""}
    suf = _longest(w, step3)
    if suf and len(w) - len(suf) >= p1:
        if suf != "ative" or len(w) - len(suf) >= p2:
            w = w[: -len(suf)] + step3[suf]

    step4 = ("al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent",
             "ism", "ate", "iti", "ous", "ive", "ize", "ion")
    suf = _longest(w, step4)
    if suf and len(w) - len(suf) >= p2:
        pre = w[: -len(suf)]
        if suf != "ion" or pre.endswith(("s", "t")):
            w = pre

    if w.endswith("e"):
        pre = w[:-1]
        if len(pre) >= p2 or (len(pre) >= p1 and not _short_syllable_end(pre)):
            w = pre
    elif w.endswith("l"):
        if len(w) - 1 >= p2 and w[:-1].endswith("l"):
            w = w[:-1]
    return w.replace("Y", "y")


def is_word(s):
    return re.fullmatch(r"[a-z0-9_']*", s) is not None
