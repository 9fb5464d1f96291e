"""License scan: ordered signature rules over normalised words.

A text is lower-cased (A-Z) and reduced to its words, joined by single blanks.
Rules are regular expressions over that line, each with a keyword that must be
present before the expression is tried, a label, a priority and a strength.  A
detection is dropped when it lies inside one of the same or a higher priority,
so "gnu lesser general public license" does not also report the general one.
Detections of `PHRASES` are never dropped.

A null text has no words.  Texts without any keyword are passed over at once.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.llm.columns import bind

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NO_WORD = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"

# Phrases whose places are reported one by one.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# License families: label, keyword or keywords, expression of the name, SPDX
# identifier.
FAMILIES = (
    ("mit", "mit|expat", "(?:mit|expat)", "mit"),
    ("apache-2", "apache", "apache(?: software)?(?: license)?(?: version)? 2(?: 0)?", "apache 2 0"),
    ("apache-1.1", "apache", "apache(?: software)?(?: license)?(?: version)? 1 1", "apache 1 1"),
    ("bsd-2-clause", "bsd", "(?:simplified bsd|bsd 2 clause|2 clause bsd|freebsd)", "bsd 2 clause"),
    ("bsd-3-clause", "bsd", "(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)", "bsd 3 clause"),
    ("bsd-4-clause", "bsd", "(?:original bsd|bsd 4 clause|4 clause bsd)", "bsd 4 clause"),
    ("0bsd", "bsd", "(?:zero clause bsd|0bsd)", "0bsd"),
    ("isc", "isc", "isc", "isc"),
    ("gpl-2", "gpl|general public", "(?:gnu )?(?:gpl|general public license)(?: version| v)? ?(?:2|v2)(?: 0)?", "gpl 2 0"),
    ("gpl-3", "gpl|general public", "(?:gnu )?(?:gpl|general public license)(?: version| v)? ?(?:3|v3)(?: 0)?", "gpl 3 0"),
    ("gpl", "gpl|general public", "(?:gnu )?(?:gpl|general public license)", "gpl"),
    ("lgpl-2.1", "lgpl|lesser general|library general", "(?:gnu )?(?:lgpl|(?:lesser|library) general public license)(?: version| v)? ?(?:2|v2)(?: 1)?",
     "lgpl 2 1"),
    ("lgpl-3", "lgpl|lesser general|library general", "(?:gnu )?(?:lgpl|lesser general public license)(?: version| v)? ?(?:3|v3)(?: 0)?", "lgpl 3 0"),
    ("lgpl", "lgpl|lesser general|library general", "(?:gnu )?(?:lgpl|(?:lesser|library) general public license)", "lgpl"),
    ("agpl-3", "agpl|affero", "(?:gnu )?(?:agpl|affero general public license)(?:(?: version| v)? ?(?:3|v3)(?: 0)?)?",
     "agpl 3 0"),
    ("gfdl", "free doc", "(?:gnu )?free documentation license", "gfdl 1 3"),
    ("mpl-2", "mozilla", "mozilla public license(?: version)?(?: 2(?: 0)?)?", "mpl 2 0"),
    ("mpl-1.1", "mozilla", "mozilla public license(?: version)? 1 1", "mpl 1 1"),
    ("epl-2", "eclipse", "eclipse public license(?: version| v)? 2(?: 0)?", "epl 2 0"),
    ("epl-1", "eclipse", "eclipse public license(?:(?: version| v)? 1(?: 0)?)?", "epl 1 0"),
    ("edl-1", "eclipse", "eclipse distribution license", "edl 1 0"),
    ("cddl-1", "common", "common development and distribution license", "cddl 1 0"),
    ("cpl-1", "common", "common public license", "cpl 1 0"),
    ("eupl-1.2", "european", "european union public licen[cs]e", "eupl 1 2"),
    ("artistic-2", "artistic", "artistic license(?: version)? 2(?: 0)?", "artistic 2 0"),
    ("artistic-1", "artistic", "artistic license", "artistic 1 0"),
    ("zlib", "zlib", "zlib(?: libpng)?", "zlib"),
    ("libpng", "libpng", "libpng", "libpng"),
    ("boost-1", "boost", "boost software license(?: version)?(?: 1(?: 0)?)?", "bsl 1 0"),
    ("busl-1.1", "business", "business source license(?: version)?(?: 1 1)?", "busl 1 1"),
    ("sspl-1", "server side", "server side public license", "sspl 1 0"),
    ("elastic-2", "elastic", "elastic license(?: version)?(?: 2(?: 0)?)?", "elastic 2 0"),
    ("unlicense", "unlicense", "unlicense", "unlicense"),
    ("wtfpl", "what the", "do what the fuck you want to public license", "wtfpl"),
    ("cc0-1", "cc0|creative commons", "(?:cc0|creative commons zero)(?: 1 0)?", "cc0 1 0"),
    ("cc-by", "cc by|creative commons", "(?:cc by|creative commons attribution)(?: [1-4] [05])?", "cc by 4 0"),
    ("cc-by-sa", "cc by|creative commons", "(?:cc by sa|creative commons attribution share ?alike)(?: [1-4] [05])?", "cc by sa 4 0"),
    ("cc-by-nd", "cc by|creative commons", "(?:cc by nd|creative commons attribution no ?derivatives)(?: [1-4] [05])?", "cc by nd 4 0"),
    ("cc-by-nc", "cc by|creative commons", "(?:cc by nc|creative commons attribution non ?commercial)(?: [1-4] [05])?", "cc by nc 4 0"),
    ("cc-by-nc-sa", "cc by|creative commons", "(?:cc by nc sa|creative commons attribution non ?commercial share ?alike)(?: [1-4] [05])?",
     "cc by nc sa 4 0"),
    ("cc-by-nc-nd", "cc by|creative commons", "(?:cc by nc nd|creative commons attribution non ?commercial no ?derivatives)(?: [1-4] [05])?",
     "cc by nc nd 4 0"),
    ("odbl-1", "open data", "open (?:data commons open )?database license", "odbl 1 0"),
    ("odc-by-1", "open data", "open data commons attribution license", "odc by 1 0"),
    ("pddl-1", "public domain", "public domain dedication and license", "pddl 1 0"),
    ("ofl-1.1", "open font", "(?:sil )?open font license(?: version)?(?: 1 1)?", "ofl 1 1"),
    ("python-2", "python", "python (?:software foundation )?license(?: version)?(?: 2)?", "python 2 0"),
    ("php-3", "php", "php license(?: version)?(?: 3(?: 01)?)?", "php 3 01"),
    ("ruby", "ruby", "ruby license", "ruby"),
    ("openssl", "openssl", "openssl license", "openssl"),
    ("ncsa", "illinois", "university of illinois(?: ncsa)? open source license", "ncsa"),
    ("postgresql", "postgresql", "postgresql license", "postgresql"),
    ("ms-pl", "microsoft", "microsoft public license", "ms pl"),
    ("ms-rl", "microsoft", "microsoft reciprocal license", "ms rl"),
    ("osl-3", "open software", "open software license", "osl 3 0"),
    ("afl-3", "academic", "academic free license", "afl 3 0"),
    ("ecl-2", "educational", "educational community license", "ecl 2 0"),
    ("upl-1", "universal", "universal permissive license", "upl 1 0"),
    ("mulan-2", "mulan", "mulan (?:permissive software|psl) (?:license )?v?2", "mulanpsl 2 0"),
    ("openrail", "rail|responsible ai", "(?:open ?rail|responsible ai license)(?: m)?", "openrail m"),
    ("llama", "llama", "llama [1-4](?: [0-9])? community license", "llama community"),
)

# Ways to state a license by name: expression around the name, priority, strength.
STATEMENTS = (
    ("spdx license identifier {id}(?: only| or later)?", 3, 1.0),
    ("(?:licensed|released|distributed|available|published|provided|shared) under (?:the )?(?:terms of (?:the )?)?"
     "{name}(?: license| licence)?", 3, 0.95),
    ("license[ds]? (?:is |under )?(?:the )?{name}(?: license| licence)?", 2, 0.8),
    ("{name} (?:license|licence)(?: agreement| terms)?", 2, 0.8),
    ("{name}", 1, 0.5),
)

# Other statements about rights: label, keyword, expression, priority, strength.
NOTICES = (
    ("mit", "permission is", "permission is hereby granted free of charge to any person obtaining a copy", 3, 1.0),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification", 3, 1.0),
    ("isc", "permission to", "permission to use copy modify and or distribute this software for any purpose", 3, 1.0),
    ("gpl", "free software", "this program is free software you can redistribute it and or modify it", 3, 1.0),
    ("public-domain", "public domain", "(?:released|dedicated|placed|is) (?:in|to|into) the public domain", 2, 0.8),
    ("all-rights-reserved", "all rights", "all rights reserved", 2, 0.8),
    ("proprietary", "confidential", "proprietary and confidential|confidential and proprietary", 2, 0.8),
    ("no-commercial-use", "commercial", "(?:non commercial|noncommercial) use only|not for commercial use", 2, 0.7),
)

# Names that are everyday words too count only next to a license word.
COMMON_WORDS = {"mit", "isc", "zlib", "libpng", "ruby"}

# A text without any of these holds no rule's words.
KEYWORDS = ("licen", "spdx", "gpl", "bsd", "cc by", "cc0", "creative commons", "public domain", "rights reserved",
            "confidential", "commercial", "permission", "redistribut", "apache", "mulan", "rail",
            " mit ", " expat ", " isc ", " zlib ", " libpng ")

# `before_end` is the negative end: in ascending order the longest detection of
# those that start together comes first.
DETECTION = ("array<struct<first: int, before_end: int, priority: int, label: string, strength: double,"
             " phrase: boolean>>")
PRIORITIES = 4


def license_rules() -> list[tuple[str, str, str, int, float, bool]]:
    """All rules as (label, keyword, expression, priority, strength, is a phrase)."""
    rules = [(label, phrase, phrase, 4, 0.95, True) for phrase, label in PHRASES.items()]
    for label, keyword, name, spdx in FAMILIES:
        for around, priority, strength in STATEMENTS:
            if around != "{name}" or label not in COMMON_WORDS:
                needed = "spdx" if "{id}" in around else keyword
                rules += [(label, word, around.format(name=name, id=spdx), priority, strength, False)
                          for word in needed.split("|")]
    rules += [(*notice, False) for notice in NOTICES]
    return rules


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Documents with their license detections.

    Adds n_words; `phrases` (every place of a phrase, in order) and `licenses`
    (the detections left after suppression), both arrays of structs with the
    first word, the negative of the word after the last, the priority, the label
    and the strength.
    """
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), NO_WORD, " ")), F.lit(" "))
    # `lower` also changes letters beyond A-Z, which can only let more texts through.
    worth_scanning = bind(F.lower("_words"), lambda line: reduce(or_, [F.contains(line, F.lit(k)) for k in KEYWORDS]))
    detections = bind(F.translate("_words", UPPER, LOWER), _detections)
    return (
        docs.withColumn("_words", words)
        .withColumn("_found", F.when(worth_scanning, detections).otherwise(F.array().cast(DETECTION)))
        .withColumns({
            "n_words": F.when(F.col("_words") == "  ", 0).otherwise(_blanks(F.col("_words")) - 1).cast("long"),
            "phrases": F.filter("_found", lambda d: d["phrase"]),
            "licenses": _not_inside_others(F.col("_found")),
        })
        .drop("_words", "_found")
    )


def _detections(line: Column) -> Column:
    """All places of all rules in a line, sorted."""
    rules = F.array(*[
        F.struct(F.lit(label).alias("label"), F.lit(keyword).alias("keyword"),
                 F.lit(f"(?<= )(?:{expression})(?= )").alias("expression"), F.lit(priority).alias("priority"),
                 F.lit(float(strength)).alias("strength"), F.lit(phrase).alias("phrase"))
        for label, keyword, expression, priority, strength, phrase in license_rules()
    ])
    candidates = F.filter(rules, lambda rule: F.contains(line, rule["keyword"]))
    return F.sort_array(F.flatten(F.transform(candidates, lambda rule: _places(line, rule))))


def _blanks(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(line: Column, rule: Column) -> Column:
    """Every place of a rule in the line, counted in words.

    Places and the gaps between them alternate, so the blanks before a place tell
    its first word.
    """
    def add(at: Column, hit: Column, gaps: Column) -> Column:
        first = at["blanks"] + F.get(gaps, F.size(at["found"])) - 1
        end = first + _blanks(hit) + 1
        place = F.struct(
            first.alias("first"), (-end).alias("before_end"), rule["priority"].alias("priority"),
            rule["label"].alias("label"), rule["strength"].alias("strength"), rule["phrase"].alias("phrase"))
        return F.struct(end.alias("blanks"), F.concat(at["found"], F.array(place)).alias("found"))

    return bind(
        F.transform(F.split(line, rule["expression"]), _blanks),
        lambda gaps: F.aggregate(
            F.regexp_extract_all(line, rule["expression"], F.lit(0)),
            F.struct(F.lit(0).alias("blanks"), F.array().cast(DETECTION).alias("found")),
            lambda at, hit: add(at, hit, gaps),
            lambda at: at["found"]))


def _not_inside_others(found: Column) -> Column:
    """Detections that lie inside none of the same or a higher priority.

    They come by start, longest first, so one lies inside an earlier one exactly
    if it ends no later than the furthest end so far of its priority or above.
    """
    def add(at: Column, d: Column) -> Column:
        reach = F.transform(at["reach"], lambda end, level: F.when(
            level < d["priority"], F.greatest(end, -d["before_end"])).otherwise(end))
        inside = F.get(at["reach"], d["priority"] - 1) >= -d["before_end"]
        return F.struct(reach.alias("reach"),
                        F.when(inside, at["kept"]).otherwise(F.concat(at["kept"], F.array(d))).alias("kept"))

    return F.aggregate(
        found,
        F.struct(F.array_repeat(F.lit(0), PRIORITIES).alias("reach"), F.array().cast(DETECTION).alias("kept")),
        add, lambda at: at["kept"])
