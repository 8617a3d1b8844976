"""License detection by ordered signature rules, with native Spark expressions only.

Signatures are regular expressions over lower-case words joined by single spaces. A text meets a
signature only if it holds the signature's keyword. Where detections overlap, one that lies inside
another is dropped; of equal spans the signature with the higher priority stays.
"""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshape.llm.columns import let
from tableshape.sources.tables import read_table

# What is not part of a word once A-Z are lower-cased: ASCII other than digits and letters.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases that always count, whatever else is found.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache",
                "general public license": "gpl"}

# Licenses by label: SPDX identifier words, then the names in use (as regular expressions).
LICENSES = {
    "mit": ("mit", "mit", r"expat"),
    "mit-0": ("mit 0", r"mit no attribution"),
    "apache": (r"apache [12] [01]", r"apache(?: software)?", r"asl 2 0"),
    "gpl": (r"gpl [123] 0(?: only| or later)?", r"(?:gnu )?general public", r"(?:gnu )?gpl ?v?[123]?"),
    "lgpl": (r"lgpl [23] [01](?: only| or later)?", r"(?:gnu )?(?:lesser|library) general public",
             r"(?:gnu )?lgpl ?v?[23]?"),
    "agpl": (r"agpl 3 0(?: only| or later)?", r"(?:gnu )?affero general public", r"(?:gnu )?agpl ?v?3?"),
    "gfdl": (r"gfdl 1 [123]", r"(?:gnu )?free documentation"),
    "bsd-2": ("bsd 2 clause", r"(?:simplified|2 clause|freebsd) bsd", r"bsd 2 clause"),
    "bsd-3": ("bsd 3 clause", r"(?:modified|new|revised|3 clause) bsd", r"bsd 3 clause"),
    "bsd-4": ("bsd 4 clause", r"(?:original|4 clause) bsd", r"bsd 4 clause"),
    "0bsd": ("0bsd", r"(?:zero clause|0 clause) bsd"),
    "isc": ("isc", "isc"),
    "mpl": (r"mpl [12] [01]", "mozilla public"),
    "epl": (r"epl [12] 0", "eclipse public"),
    "cddl": (r"cddl 1 [01]", "common development and distribution"),
    "cpl": ("cpl 1 0", "common public"),
    "eupl": (r"eupl 1 [012]", "european union public"),
    "artistic": (r"artistic [12] 0", "artistic"),
    "zlib": ("zlib", r"zlib(?: libpng)?"),
    "boost": ("bsl 1 0", "boost software"),
    "unlicense": ("unlicense", "the unlicense"),
    "wtfpl": ("wtfpl", r"do what the \w+ you want to public"),
    "python": (r"psf 2 0|python 2 0", r"python(?: software foundation)?"),
    "php": (r"php 3 0[1]?", "php"),
    "ruby": ("ruby", "ruby"),
    "postgresql": ("postgresql", "postgresql"),
    "openssl": ("openssl", "openssl"),
    "ofl": (r"ofl 1 [01]", r"(?:sil )?open font"),
    "ms-pl": ("ms pl", "microsoft public"),
    "ms-rl": ("ms rl", "microsoft reciprocal"),
    "osl": (r"osl [123] [01]", "open software"),
    "afl": (r"afl [123] [012]", "academic free"),
    "odbl": ("odbl 1 0", "open database"),
    "odc-by": ("odc by 1 0", "open data commons attribution"),
    "pddl": ("pddl 1 0", "public domain dedication and"),
    "ecl": (r"ecl [12] 0", "educational community"),
    "upl": ("upl 1 0", "universal permissive"),
    "ncsa": ("ncsa", r"(?:university of illinois )?ncsa(?: open source)?"),
    "bsl": ("busl 1 1", "business source"),
    "sspl": ("sspl 1 0", "server side public"),
    "elastic": ("elastic 2 0", "elastic"),
    "cc0": ("cc0 1 0", "creative commons zero", "cc zero", r"cc0(?: 1 0)?(?: universal)?"),
    "cc-by": (r"cc by [1234] [05]", r"creative commons attribution", r"cc by"),
    "cc-by-sa": (r"cc by sa [1234] [05]", r"creative commons attribution sharealike", r"cc by sa"),
    "cc-by-nd": (r"cc by nd [1234] [05]", r"creative commons attribution noderivatives", r"cc by nd"),
    "cc-by-nc": (r"cc by nc [1234] [05]", r"creative commons attribution noncommercial", r"cc by nc"),
    "cc-by-nc-sa": (r"cc by nc sa [1234] [05]",
                    r"creative commons attribution noncommercial sharealike", r"cc by nc sa"),
    "cc-by-nc-nd": (r"cc by nc nd [1234] [05]",
                    r"creative commons attribution noncommercial noderivatives", r"cc by nc nd"),
}
# Where a license is named, in order of priority: pattern around the name, confidence.
FORMS = [
    (r"spdx license identifier {spdx}", 1.0),
    (r"(?:licen[sc]ed|released|distributed|available|published) under (?:the )?(?:terms of )?"
     r"(?:the )?{name}(?: licen[sc]es?)?(?: v(?:ersion)?)?(?: \d+(?: \d+)?)?", 0.95),
    (r"{name} (?:public )?licen[sc]es?(?: v(?:ersion)?)?(?: \d+(?: \d+)?)?", 0.9),
    (r"licen[sc]e (?:is )?(?:the )?{name}(?: \d+(?: \d+)?)?", 0.7),
]
# Whole sentences that belong to one license text.
SENTENCES = [
    ("mit", "permission is hereby granted", "permission is hereby granted free of charge to any person "
            "obtaining a copy", 1.0),
    ("isc", "permission to use copy modify", "permission to use copy modify and or distribute this software "
            "for any purpose", 1.0),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms", 0.9),
    ("gpl", "free software foundation", "under the terms of the gnu general public license as published by "
            "the free software foundation", 1.0),
    ("cc", "creativecommons", r"creativecommons org licenses [a-z ]+ \d 0", 0.9),
    ("apache", "apache org", r"(?:www )?apache org licenses license 2 0", 0.95),
    ("public-domain", "public domain", r"(?:released|placed|dedicated) (?:in|in ?to|to) the public domain", 0.9),
    ("proprietary", "all rights reserved", "all rights reserved", 0.5),
]


# Each signature holds one of these or ``GRANT``; texts without any are not searched.
ANCHORS = ["licen", "spdx", "gpl", "bsd", "mozilla", "apache", "creative", "permission",
           "redistribution", "foundation", "domain", "reserved"]
# How a license is named without the word itself, as in "available under CC BY 4.0".
GRANT = rf"(?:released|distributed|available|published){GAPS}under"


def _keyword(name: str) -> str:
    """The longest word that every match of ``name`` holds."""
    fixed = re.sub(r"\((?:[^()]|\([^()]*\))*\)\??|\[[^]]*\]\??|.\?|\\w\+?", " ", name)
    return max(re.findall("[a-z0-9]+", fixed), key=len)


def signatures() -> list[tuple[str, str, str, int, float]]:
    """(label, keyword, pattern, priority, confidence); the smallest priority number wins."""
    rules = [(label, keyword, pattern, confidence) for label, keyword, pattern, confidence in SENTENCES]
    for form, confidence in FORMS:
        for label, (spdx, *names) in LICENSES.items():
            if "{spdx}" in form:
                rules.append((label, "spdx", form.format(spdx=f"(?:{spdx})"), confidence))
            else:
                rules += [(label, _keyword(name), form.format(name=f"(?:{name})"), confidence)
                          for name in names]
    return [(label, keyword, rf"(?<= ){pattern}(?= )", k, confidence)
            for k, (label, keyword, pattern, confidence) in enumerate(rules)]


def _matches(text: Column, rule: Column) -> Column:
    """Spans of all matches of a rule in words. Matches are whole words; a mark before each shows its place."""
    marked = F.split(F.regexp_replace(text, rule["pattern"], F.lit("\x01$0")), " ")
    starts = F.array_compact(F.transform(marked, lambda word, k: F.when(F.startswith(word, F.lit("\x01")), k)))
    found = F.regexp_extract_all(text, rule["pattern"], F.lit(0))
    return F.zip_with(starts, found, lambda start, match: F.struct(
        start.alias("start"), (start + F.regexp_count(match, F.lit(" ")) + 1).alias("stop"),
        rule["priority"].alias("priority"), rule["label"].alias("label"), rule["confidence"].alias("confidence")))


def _outermost(ordered: Column) -> Column:
    """Spans that reach farther than all before them.

    Kept spans are gathered in blocks, since an array is copied whenever it grows.
    """
    block = 256
    none = F.slice(ordered, 1, 0)

    def keep(state: Column, span: Column) -> Column:
        return F.when(span["stop"] <= state["reach"], state).otherwise(F.struct(
            span["stop"].alias("reach"), F.concat(state["kept"], F.array(span)).alias("kept")))

    def keep_block(state: Column, at: Column) -> Column:
        return let(F.aggregate(F.slice(ordered, at, block), F.struct(state["reach"].alias("reach"), none.alias("kept")), keep),
                   lambda new: F.struct(new["reach"].alias("reach"), F.concat(state["blocks"], F.array(new["kept"])).alias("blocks")))

    places = F.sequence(F.lit(1), F.greatest(F.size(ordered), F.lit(1)), F.lit(block))
    return F.flatten(F.aggregate(places, F.struct(F.lit(-1).alias("reach"), F.slice(F.array(none), 1, 0).alias("blocks")),
                                 keep_block)["blocks"])


def detect_licenses(text: Column) -> Column:
    """Detections in a normalised text (single spaces, also at both ends), none inside another.

    An array of (start, stop, priority, label, confidence), by position in words.
    """
    rules = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(keyword).alias("keyword"),
                               F.lit(pattern).alias("pattern"), F.lit(priority).alias("priority"),
                               F.lit(confidence).alias("confidence"))
                      for label, keyword, pattern, priority, confidence in signatures()])
    found = F.flatten(F.transform(F.filter(rules, lambda r: F.contains(text, r["keyword"])),
                                  lambda r: _matches(text, r)))
    # By start, the longest first and then by priority: what ends no later than an earlier one is inside it.
    ordered = F.transform(F.sort_array(F.transform(found, lambda d: F.struct(
        d["start"].alias("start"), (-d["stop"]).alias("back"), d["priority"].alias("priority"),
        d.alias("detection")))), lambda s: s["detection"])
    return let(ordered, _outermost)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with words, base phrases and license detections per document.

    Adds n_words, base (array of word place and label), detections, labels and score (the highest
    confidence, 0 without any). Only texts that hold a keyword are normalised and searched. NULL
    counts as empty. Columns other than doc_id are left behind.
    """
    body = F.coalesce("text", F.lit(""))
    held = let(F.lower(body), lambda t: reduce(or_, [F.contains(t, F.lit(a)) for a in ANCHORS]) | (
        F.contains(t, F.lit("under")) & t.rlike(GRANT)))
    lower = F.translate(body, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    normal = F.concat(F.lit(" "), F.btrim(F.regexp_replace(lower, GAPS, " "), F.lit(" ")), F.lit(" "))
    base = let(F.split(F.btrim(F.col("normal"), F.lit(" ")), " "), lambda words: F.flatten(F.array(*[
        F.transform(F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: _starts(words, i, phrase.split(" "))),
                    lambda i: F.struct(i.alias("word"), F.lit(label).alias("label")))
        for phrase, label in BASE_PHRASES.items()])))
    rows = docs.select("doc_id", F.regexp_count(body, F.lit(WORD)).cast("long").alias("n_words"),
                       F.when(held, normal).alias("normal"))
    return rows.select("doc_id", "n_words", F.when(F.contains("normal", F.lit("license")), base).alias("base"),
                       F.when(F.col("normal").isNotNull(), detect_licenses(F.col("normal"))).alias("detections")
                       ).withColumns({
                           "labels": F.array_sort(F.array_distinct(F.concat(
                               F.coalesce(F.col("base.label"), F.array().cast("array<string>")),
                               F.coalesce(F.col("detections.label"), F.array().cast("array<string>"))))),
                           "score": F.greatest(F.coalesce(F.array_max("detections.confidence"), F.lit(0.0)),
                                               F.when(F.size("base") > 0, 0.8).otherwise(0.0)),
                       })


def _starts(words: Column, at: Column, phrase: list[str]) -> Column:
    met = F.get(words, at) == phrase[0]
    for k, word in enumerate(phrase[1:], 1):
        met = met & F.coalesce(F.get(words, at + k) == word, F.lit(False))
    return met


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and labels of every document."""
    found = scan_licenses(read_table(spark, root, "documents", ["doc_id", "text"]))
    return found.select(
        "doc_id", "n_words", F.when(F.col("base").isNull(), 0).otherwise(F.size("base")).cast("long").alias("n_base"),
        F.array_min("base.word").cast("long").alias("first_word"),
        F.array_max("base.word").cast("long").alias("last_word"),
        F.coalesce(F.array_join(F.array_sort(F.array_distinct("base.label")), ","), F.lit("")).alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")
